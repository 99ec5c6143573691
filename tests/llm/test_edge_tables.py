"""Every job over documents on an empty table, and on nulls, ties, repeats, a very long text and clashing column names."""

import pytest

from shoplake.llm import exact_dedup, language_model, mixing, neighbours, personal_data, pieces, quality, simhash, warc

CLASHING = ["row", "key", "label", "n", "choice", "cell", "component", "fingerprint", "size", "target", "taken", "kept",
            "keep_id", "held_out", "score", "rank", "count", "place"]
JOBS = [mixing.run_source_mixing, language_model.run_language_model, quality.run_quality_scores,
        personal_data.run_personal_data, pieces.run_piece_encoding, exact_dedup.run_exact_dedup,
        simhash.run_simhash_dedup]
# The texts are made up for the test.
TEXTS = [None, "", " \n\t", "one", "One", "the same text in two rows", "the same text in two rows", "é 漢字 \U0001f600 \u0000",
         "word " * 200_000, "x" * 3_000]


def _write(spark, folder, rows):
    extra = ", ".join(f"{name} string" for name in CLASHING)
    documents = [(i, text, None if i % 3 else "web", *["x"] * len(CLASHING)) for i, text in enumerate(rows)]
    spark.createDataFrame(documents, f"doc_id long, text string, source string, {extra}").write.parquet(
        f"{folder}/documents.parquet")
    labels = [(i, None if i == 3 else i % 2, "x") for i in range(len(rows))]
    spark.createDataFrame(labels, "doc_id long, quality int, text string").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def odd_root(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("odd"), TEXTS)


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("empty"), [])


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_one_row_per_document(spark, odd_root, empty_root, job):
    assert sorted(r.doc_id for r in job(spark, odd_root).select("doc_id").collect()) == list(range(len(TEXTS)))
    assert job(spark, empty_root).collect() == []


def test_vectors_without_direction_take_no_part(spark, tmp_path):
    vectors = [(0, [1.0, 0.0]), (50, [1.0, 0.0]), (51, [0.0, 0.0]), (52, None), (53, [1.0, None]),
               (54, [float("nan"), 1.0]), (55, [0.0, 2.0])]
    spark.createDataFrame([(*v, "x") for v in vectors], "vec_id long, embedding array<float>, rank string").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    found = [tuple(r)[:4] for r in neighbours.run_vector_search(spark, str(tmp_path)).orderBy("query_id", "rank").collect()]
    assert found == [(0, 1, 50, 1.0), (0, 2, 55, 0.0), (50, 1, 0, 1.0), (50, 2, 55, 0.0)]


def test_pages_without_payload_revisit_the_first(spark, tmp_path):
    pages = [(3, None, "", "x"), (1, "u", None, "x"), (2, "u", "<p>", "x")]
    spark.createDataFrame(pages, "page_id long, url string, html string, payload_digest string").write.parquet(
        f"{tmp_path}/pages.parquet")
    found = warc.run_page_archive(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found] == [
        (1, 0, "response", None), (2, 3, "response", None), (3, 0, "revisit", 1)]
