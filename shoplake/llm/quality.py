"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader updates.

A document's features are the pairs and single words of two streams: its words, and their
shapes (runs of lower-case letters, capitals and digits shrink to one mark each, other
characters stay). Shapes let the model judge words that it never saw. Every n-gram is
hashed to one of 2**BITS weights; the score is the logistic function of a sparse dot
product, so scoring needs nothing but the weight vector, whose size is fixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .common import byte_codes, hashed_words, mixed, text_buffer

BITS = 18
TRAINING_ROWS = 8000
PASSES = 6
#: Added to the number of n-grams that a text's counts are divided by: very short texts lean on the bias.
SMOOTHING = 10
REPEATED = 1


@cache
def _shape_classes() -> np.ndarray:
    classes = np.arange(256)
    classes[97:123] = 97
    classes[65:91] = 65
    classes[48:58] = 48
    classes[128:] = 97
    return classes.astype(np.uint8)


def _shapes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with each run of bytes of one class cut to its first byte."""
    classes = _shape_classes()[data]
    first = np.ones(len(data), bool)
    first[1:] = classes[1:] != classes[:-1]
    first[bounds[:-1][bounds[:-1] < len(data)]] = True
    kept, filled = np.zeros(len(bounds), np.int64), np.flatnonzero(np.diff(bounds))
    if len(filled):
        kept[filled + 1] = np.add.reduceat(first, bounds[filled], dtype=np.int64)
    return classes[first], np.cumsum(kept)


def ngram_keys(column: pa.Array, bits: int = BITS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(stream, row, weight index) of the n-grams of all texts, in slices of about a megabyte of text."""
    data, bounds = text_buffer(column)
    for stream, (part, edges) in enumerate(((data, bounds), _shapes(data, bounds))):
        last = np.full(1, -1), np.zeros(1, np.uint64)
        for row, word in hashed_words(part, edges, byte_codes(lower=False)):
            before = np.concatenate([last[0], row[:-1]]), np.concatenate([last[1], word[:-1]])
            last = (row[-1:], word[-1:]) if len(row) else last
            follows = before[0][:len(row)] == row
            before = before[1][:len(row)]
            # A word that repeats the one before is the same n-gram whatever the word.
            pair = np.where(word == before, np.uint64(REPEATED), mixed(before * np.uint64(3) + word))[follows]
            keys = mixed(np.concatenate([word, pair]) + np.uint64(stream)) >> np.uint64(64 - bits)
            yield stream, np.concatenate([row, row[follows]]), keys.astype(np.int64)


def text_features(text: pa.Array, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Weight indices, each once, and their values for one text; a long text's values add up to about one per stream."""
    found = [(stream, key) for stream, _, key in ngram_keys(text, bits)]
    streams = [np.concatenate([k for s, k in found if s == stream]) for stream in sorted({s for s, _ in found})]
    if not streams:
        return np.full(1, 1 << bits), np.ones(1)
    at, where = np.unique(np.concatenate(streams), return_inverse=True)
    values = np.concatenate([np.full(len(k), 1 / (SMOOTHING + len(k))) for k in streams])
    return np.append(at, 1 << bits).astype(np.int32), np.append(np.bincount(where, values), 1).astype(np.float32)


def text_scores(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The logistic function of each text's sparse dot product with the weights."""
    bits = (len(weights) - 1).bit_length() - 1
    sums, counts = np.zeros((2, len(column))), np.zeros((2, len(column)))
    for stream, row, key in ngram_keys(column, bits):
        sums[stream] += np.bincount(row, weights[key], len(column))
        counts[stream] += np.bincount(row, minlength=len(column))
    total = (sums / (SMOOTHING + counts)).sum(axis=0) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def ftrl_weights(examples: list[tuple[np.ndarray, np.ndarray, int]], size: int, passes: int = PASSES,
                 alpha: float = 1.0, beta: float = 1.0, l1: float = 0.01, l2: float = 0.01) -> np.ndarray:
    """Weights after ``passes`` over (indices, values, label) examples; the last weight is the bias."""
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull, steps = z[at], n[at]
        return np.where(np.abs(pull) <= l1, 0.0,
                        (np.sign(pull) * l1 - pull) / ((beta + np.sqrt(steps)) / alpha + l2))

    for _ in range(passes):
        for at, value, label in examples:
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
            squares = slope * slope
            z[at] += slope - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / alpha * w
            n[at] += squares
    return weights(slice(None))


def train(labelled: DataFrame, bits: int = BITS) -> np.ndarray:
    """Fit the weights to ``labelled`` (text, label 0 or 1, key), a table small enough for one task.

    The updates follow each other, as the method asks, in a hashed order of ``key``. Without
    any row all weights are zero and every score is one half.
    """
    sample = labelled.select(F.col("text").cast("string").alias("text"), F.col("label").cast("int").alias("label"),
                             F.xxhash64("key").alias("place"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            examples += [(place, *text_features(batch["text"].slice(i, 1), bits), label) for i, (label, place) in
                         enumerate(zip(batch["label"].to_pylist(), batch["place"].to_pylist()))]
        examples.sort(key=lambda x: x[0])
        weights = ftrl_weights([x[1:] for x in examples], 1 << bits).astype("<f4")
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    fitted = sample.repartition(1).mapInArrow(fit, "weights binary").first()
    return np.frombuffer(fitted[0], "<f4") if fitted else np.zeros((1 << bits) + 1, "<f4")


def quality_scores(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, score (0 to 1, higher: good quality likelier) and predicted (1 from one half up) of every text.

    Null, empty and blank texts are scored by the bias alone. One row per input row.
    """
    model = documents.sparkSession.sparkContext.broadcast(weights)  # 2**BITS numbers, whatever the input

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = text_scores(batch["text"], model.value)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(chance), pa.array(
                (chance >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, score double, predicted int")


def held_out() -> Column:
    """Whether a document's label is kept from training, to measure the classifier on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def trained_weights(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights fitted to documents whose label is not held out.

    At most ``max_rows`` labels are used, those that come first in a hashed order. They are
    sent to all tasks, which pick the texts out where they lie.
    """
    marks = labels.select("doc_id", F.col("quality").alias("label")).where(F.col("label").isin(0, 1)).where(~held_out())
    sample = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return train(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").withColumn(
        "key", F.col("doc_id")))


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts; all columns stay. Rows are judged where they lie, without a shuffle."""
    model = documents.sparkSession.sparkContext.broadcast(trained_weights(documents, labels))

    def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(text_scores(batch["text"], model.value) >= 0.5))

    return documents.mapInArrow(accepted, documents.schema)


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learnt from the labels that are not held out."""
    documents = spark.read.parquet(table_path(root, "documents"))
    weights = trained_weights(documents, spark.read.parquet(table_path(root, "labels")))
    return quality_scores(documents, weights).select("doc_id", held_out().alias("held_out"), "score", "predicted")
