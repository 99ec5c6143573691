"""The catalog search index against a plain Python index, and searches over a few products."""

import math
import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from shoplake import schemas
from shoplake.operators import catalog_search
from shoplake.plans import analytics
from shoplake.session import fresh_work_dir
from shoplake.sources.tables import read_lake

from .compare import assert_same_rows, plain_rows, spark_rows


def words_of(text):
    kept = [c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M"]
    return "".join(c if unicodedata.category(c)[0] in "LN" else " " for c in "".join(kept).lower()).split(" ")


def plain_index(rows):
    texts = defaultdict(set)
    for r in rows:
        tenant = None if r.tenant_id is None else r.tenant_id.strip().lower()
        texts[tenant, r.product_id] |= {(f, r[f]) for f in ("name", "description") if r[f] is not None}
    counts = {p: Counter(w for _, t in found for w in words_of(t) if w) for p, found in texts.items()}
    shops, holders = defaultdict(list), Counter()
    for (tenant, _), words in counts.items():
        shops[tenant].append(words.total())
        holders.update((tenant, w) for w in words)
    for (tenant, product), words in counts.items():
        size = len(shops[tenant])
        for w, f in words.items():
            n, relative = holders[tenant, w], words.total() / (sum(shops[tenant]) / size)
            yield tenant, w, product, f, math.log(1 + (size - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * relative)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_index_equals_plain_python(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = plain_rows(plain_index(read_lake(spark, root, "products").collect()))
    assert expected
    assert_same_rows(spark_rows(analytics.run_catalog_search_index(spark, root)), expected)


def test_search_ignores_case_and_accents(spark):
    # Made-up products: one repeated, one without words, one of another shop.
    rows = [("p1", "A ", "Café molido", "café de altura"), ("p1", "a", "Café molido", "café de altura"),
            ("p2", "a", "Taza", "para cafe"), ("p3", "a", "🙂", None), ("p4", "b", "Café", None), ("p5", None, "Té", "")]
    products = spark.createDataFrame(rows, "product_id string, tenant_id string, name string, description string")
    index = catalog_search.build_search_index(products, fresh_work_dir(spark, "search-test"))
    found = lambda *query: [r.product_id for r in catalog_search.search(index, *query).collect()]
    assert found("a", "CAFÉ") == ["p1", "p2"]
    assert found("a", "taza de café", 1) == ["p2"]
    assert found(None, "te") == ["p5"]
    assert found("a", "...") == found("c", "café") == []


def test_empty_catalog(spark):
    products = spark.createDataFrame([], schemas.PRODUCTS)
    assert catalog_search.build_search_index(products, fresh_work_dir(spark, "search-test")).count() == 0
