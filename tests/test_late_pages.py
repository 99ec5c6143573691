"""Pages that arrive late, twice or after a stop."""

from collections import Counter
from decimal import Decimal

import pytest

from shoplake.plans import landing, late_pages
from shoplake.session import fresh_work_dir


@pytest.fixture
def exports(spark, small_root):
    """Lines of the export dealt out to made-up page numbers: 1 to 9, 70,000 and 70,001."""
    lines = landing._exports(spark, small_root).drop("page_no")
    pages = "CASE WHEN line_no % 11 < 9 THEN line_no % 11 + 1 ELSE line_no % 11 + 69991 END"
    return lines.selectExpr("*", f"{pages} AS page_no").persist()


def ranges(spark, record):
    return sorted((r.first_page, r.last_page, r.rows) for r in late_pages.pages_done(spark, record).collect())


def expected(exports, *runs):
    counts = {r.page_no: r["count"] for r in exports.groupBy("page_no").count().collect()}
    return [(a, b, sum(counts[p] for p in range(a, b + 1))) for a, b in runs]


def test_every_page_lands_once_in_any_order(spark, exports):
    work = fresh_work_dir(spark, "late-test")
    deliver = lambda pages: late_pages.land_delivery(spark, exports.where(f"page_no IN {pages}"), f"{work}/lake", f"{work}/done")
    deliver((5, 7, 70000))
    assert ranges(spark, f"{work}/done") == expected(exports, (5, 5), (7, 7), (70000, 70000))
    deliver((1, 2, 6, 7))
    assert ranges(spark, f"{work}/done") == expected(exports, (1, 2), (5, 7), (70000, 70000))
    assert deliver((2, 6)) == 0
    deliver((1, 2, 3, 4, 5, 6, 7, 8, 9, 70000, 70001))
    assert ranges(spark, f"{work}/done") == expected(exports, (1, 9), (70000, 70001))
    got = {r.source_table: r.rows for r in landing.lake_row_counts(spark, f"{work}/lake", landing.SOURCE_TABLES).collect()}
    assert got == {r.source_table: r["count"] for r in exports.groupBy("source_table").count().collect()}


def test_stopped_delivery_leaves_no_doubles(spark, exports, monkeypatch):
    """The next run brings other pages than the one that stopped halfway; both end up in the lake once."""
    work = fresh_work_dir(spark, "late-test")
    late_pages.land_delivery(spark, exports.where("page_no = 9"), f"{work}/lake", f"{work}/done")
    write, calls = late_pages.write_lake_table, Counter()

    def stop_at_fourth(*args):
        calls["n"] += 1
        if calls["n"] == 4:
            raise OSError("stopped")
        write(*args)

    with monkeypatch.context() as patch:
        patch.setattr(late_pages, "write_lake_table", stop_at_fourth)
        with pytest.raises(OSError):
            late_pages.land_delivery(spark, exports.where("page_no < 9"), f"{work}/lake", f"{work}/done")
    assert ranges(spark, f"{work}/done") == expected(exports, (9, 9))
    late_pages.land_delivery(spark, exports.where("page_no = 3 AND source_table = 'reports'"), f"{work}/lake", f"{work}/done")
    late_pages.land_delivery(spark, exports.where("page_no <> 3"), f"{work}/lake", f"{work}/done")
    got = {r.source_table: r.rows for r in landing.lake_row_counts(spark, f"{work}/lake", landing.SOURCE_TABLES).collect()}
    assert got == {r.source_table: r["count"] for r in exports.where("page_no <> 3 OR source_table = 'reports'").groupBy(
        "source_table").count().collect()}


def test_inferred_numbers_stay_exact(spark, tmp_path):
    # Made-up items whose numbers are long, small, written with an exponent, or too long for any decimal.
    values = ["123456789012345678901234", "0.12345678901234", "1e3", "-7"]
    items = [f'{{"Item": {{"id": {{"S": "{i}"}}, "n": {{"N": "{v}"}}, "huge": {{"N": "{v}e20"}}, '
             f'"in": {{"M": {{"l": {{"L": [{{"N": "{i}.25"}}, {{"N": "1"}}]}}}}}}}}}}' for i, v in enumerate(values)]
    lines = spark.createDataFrame([(item,) for item in items], "item string")
    rows = landing.land_inferred(lines, str(tmp_path), "things")["things"].orderBy("id").collect()
    assert [r.n for r in rows] == [Decimal(v) for v in values]
    assert [r.huge for r in rows] == [f"{v}e20" for v in values]
    assert [str(r["in"].l[0]) for r in rows] == ["0.25", "1.25", "2.25", "3.25"]
