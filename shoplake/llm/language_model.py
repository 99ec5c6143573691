"""Scoring texts with an interpolated modified Kneser-Ney language model of word triples.

The model is counted over all training texts in Spark and kept as sorted hash arrays on
shared storage. Workers map the arrays into memory, so neither the driver nor any worker
holds the model whole, and its size may grow with the corpus.

Words are known by a 64-bit hash; a word's number is its place among all sorted hashes. A
pair's key is the numbers of both words. A triple's key is the place of its first two words'
pair in that pair's bucket and the number of its last word. Triples of one pair share a
bucket, except that those of very frequent pairs are spread over all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_work_dir
from ..sources.tables import table_path
from .common import byte_codes, hashed_words, mixed, text_buffer
from .key_counts import SortedCounts, count_keys

END_WORD = np.uint64(1)
#: Triples are spread over all buckets if their first two words occur together so many times.
SPREAD_FROM = 1 << 16
BUCKET_BITS = 7
CHUNK = 1 << 20
LOW = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)
SPREAD = np.uint64(1 << 63)


def _word_slices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, hash) of all words of a text column, then the end of every text."""
    yield from hashed_words(*text_buffer(column), byte_codes(lower=True))
    yield np.arange(len(column)), np.full(len(column), END_WORD)


def _bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _number_bucket(numbers: np.ndarray, bits: int) -> np.ndarray:
    return _bucket(mixed(mixed(numbers.astype(np.uint64) + np.uint64(1))), bits)


@dataclass
class Vocabulary:
    """Counts of all training words."""

    words: SortedCounts
    bits: int
    tokens: int

    def __post_init__(self) -> None:
        sizes = self.words.sizes(1 << self.bits)
        self.starts = np.cumsum(sizes) - sizes
        self.size = int(sizes.sum())
        if self.size + 1 > int(LOW):
            raise OverflowError("the model numbers words with 32 bits; this corpus has more distinct words")

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (``size`` for unknown words) and count of every word; each distinct word is searched once."""
        distinct, back = np.unique(hashes, return_inverse=True)
        buckets = _bucket(distinct, self.bits)
        places, counts = self.words.find(distinct, buckets)
        return np.where(places < 0, self.size, self.starts[buckets] + places)[back], counts[back]


def _before(row: np.ndarray, own: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """The value before each of ``own`` in its text; ``kept`` has every text's last value and is brought up to date."""
    opens = np.concatenate([[True], row[1:] != row[:-1]])[:len(row)]
    before = np.where(opens, kept[row], np.concatenate([own[:1], own[:-1]]))
    kept[row] = own  # of equal rows the last one counts
    return before


def _pair_slices(column: pa.Array, vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, ...]]:
    """(row, pair key, count of the word) of every token with the one before; the first word of a text follows its start."""
    last = np.full(len(column), vocabulary.size + 1)
    for row, hashes in _word_slices(column):
        number, count = vocabulary.look_up(hashes)
        yield row, _before(row, number, last).astype(np.uint64) << HALF | number.astype(np.uint64), count


@dataclass
class Pairs:
    """Counts of all training pairs. A pair's id is its bucket and its place there; -1 stands for none."""

    counts: SortedCounts
    bits: int
    spread_from: int = SPREAD_FROM

    def __post_init__(self) -> None:
        if self.counts.sizes(1 << self.bits).max(initial=0) >> 31:
            raise OverflowError("a bucket holds more pairs than 31 bits can number; count with more buckets")

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id and count of every pair."""
        buckets = _number_bucket(keys, self.bits)
        places, counts = self.counts.find(keys, buckets)
        return np.where(places < 0, -1, buckets << 32 | places), counts

    def triples(self, ids: np.ndarray, counts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Key and bucket of the triples that known pairs of such counts form with the words after them."""
        often = counts >= self.spread_from
        keys = ids.astype(np.uint64) << HALF | words
        return np.where(often, keys | SPREAD, keys), ids >> 32 ^ np.where(often, _number_bucket(words, self.bits), 0)

    def first_pairs(self, keys: np.ndarray, bucket: int) -> np.ndarray:
        """Ids of the pairs that the triples in a bucket begin with: the reverse of :meth:`triples`."""
        spread = np.where(keys >= SPREAD, _number_bucket(keys & LOW, self.bits), 0)
        return (bucket ^ spread) << 32 | ((keys & ~SPREAD) >> HALF).astype(np.int64)


def _triple_slices(column: pa.Array, vocabulary: Vocabulary, pairs: Pairs) -> Iterator[tuple[np.ndarray, ...]]:
    """Every token's row, count and pair, and the pair before it.

    Yields (row, count of the word, distinct pair keys, their ids, their counts, which of them
    each token has, id of the pair before, its count). A text's first word has no pair before.
    """
    last = np.full(len(column), -1), np.zeros(len(column), np.int64)
    for row, keys, count in _pair_slices(column, vocabulary):
        distinct, back = np.unique(keys, return_inverse=True)
        ids, seen = pairs.look_up(distinct)
        yield (row, count, distinct, ids, seen, back,
               *(_before(row, own[back], kept) for own, kept in zip((ids, seen), last)))


def _less(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts - discounts[np.minimum(counts, 3) - 1] * (counts > 0)


@dataclass
class TripleModel:
    """Counts of words, pairs and triples, and of what stands around words and pairs.

    ``around_pairs`` has for each pair that occurs repeatedly how many words follow it once,
    twice and more often, and how many precede it. ``around_words`` has the same of words, where
    a pair counts by the number of words that precede it (one that starts a text, by its
    occurrences), and the sum of these counts. Discounts are those of triples, pairs and words.
    """

    vocabulary: Vocabulary
    pairs: Pairs
    triples: SortedCounts
    around_pairs: SortedCounts
    around_words: SortedCounts
    discounts: tuple[np.ndarray, np.ndarray, np.ndarray]
    pair_types: int
    word_classes: np.ndarray

    def pair_chances(self, keys: np.ndarray, ids: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """The chance of each pair's second word after its first."""
        _, by_pair, by_word = self.discounts
        size, types = self.vocabulary.size, max(self.pair_types, 1)
        first, word = keys >> HALF, keys & LOW
        before = self._around_word(word)[3]
        left = by_word @ self.word_classes / types if self.pair_types else 1.0
        alone = _less(before, by_word) / types + left / (size + 1)
        *followers, _, total = self._around_word(first)
        ways = np.where(first == size + 1, seen, self._around_pair(ids, seen)[3])
        some = np.maximum(total, 1)
        return _less(ways, by_pair) / some + np.where(total > 0, by_pair @ np.stack(followers) / some, 1.0) * alone

    def log_chances(self, keys: np.ndarray, ids: np.ndarray, seen: np.ndarray, back: np.ndarray,
                    context: np.ndarray, total: np.ndarray) -> np.ndarray:
        """log10 of each token's chance after the two before it (arguments as :func:`_triple_slices` yields them)."""
        chances = self.pair_chances(keys, ids, seen)[back]
        known = np.flatnonzero(total)
        context, total = context[known], total[known]
        times = self.triples.find(*self.pairs.triples(context, total, keys[back[known]] & LOW))[1]
        distinct, one, again = np.unique(context, return_index=True, return_inverse=True)
        followers = self._around_pair(distinct, total[one])[:3]
        passed_on = (self.discounts[0] @ followers)[again]
        chances[known] = (_less(times, self.discounts[0]) + passed_on * chances[known]) / total
        return np.log10(chances)

    def _around_word(self, numbers: np.ndarray) -> np.ndarray:
        """What stands around words, one row per role from 0 to 4."""
        distinct, back = np.unique(numbers, return_inverse=True)
        return self.around_words.find_series(
            distinct * np.uint64(8), _number_bucket(distinct, self.vocabulary.bits), 5)[:, back]

    def _around_pair(self, ids: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """What stands around pairs, one row per role from 0 to 3.

        A pair that occurs once has one word before it and one, once, after it.
        """
        found = np.where((seen == 1) & np.array([[True], [False], [False], [True]]), 1, 0)
        often = np.flatnonzero(seen > 1)
        keys = (ids[often] & 0xFFFFFFFF).astype(np.uint64) * np.uint64(4)
        found[:, often] = self.around_pairs.find_series(keys, ids[often] >> 32, 4)
        return found


def _classes(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4, and how many there are."""
    return [*(int((counts == n).sum()) for n in range(1, 5)), len(counts)]


def _discounts(classes: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts of counts 1, 2 and more; classes too rare to tell take half a count."""
    n = classes[:4].astype(float)
    if not n.all():
        return np.full(3, 0.5)
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], 0.01, [0.99, 1.99, 2.99])


def _chunks(batches: Iterable[pa.RecordBatch], counts: SortedCounts) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(bucket, first place, keys, counts) of the listed buckets, a part at a time."""
    for batch in batches:
        for bucket in batch["bucket"].to_pylist():
            keys, sums = counts.arrays(bucket)
            for begin in range(0, len(keys), CHUNK):
                yield bucket, begin, np.array(keys[begin:begin + CHUNK]), sums[begin:begin + CHUNK].astype(np.int64)


def _bucket_rows(spark: SparkSession, counts: SortedCounts) -> DataFrame:
    return spark.createDataFrame([(b,) for b in sorted(counts.parts)], "bucket int").repartition(
        max(1, len(counts.parts)))


def train_model(texts: DataFrame, bits: int = BUCKET_BITS, spread_from: int = SPREAD_FROM) -> TripleModel:
    """Count the model over the ``text`` column of all rows, in five passes of which three read the texts."""
    spark = texts.sparkSession
    path = fresh_work_dir(spark, "language-model")
    rows = texts.select(F.col("text").cast("string").alias("text"))

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for _, hashes in _word_slices(batch["text"]):
                distinct, counts = np.unique(hashes, return_counts=True)
                yield distinct, counts, _bucket(distinct, bits)

    counted = count_keys(rows, words, f"{path}/words", lambda _, sums: [int(sums.sum())])
    vocabulary = Vocabulary(counted, bits, sum(n for n, in counted.notes.values()))
    shared = spark.sparkContext.broadcast(vocabulary)  # names and sizes of files, not the words

    def pair_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for _, keys, _ in _pair_slices(batch["text"], shared.value):
                distinct, counts = np.unique(keys, return_counts=True)
                yield distinct, counts, _number_bucket(distinct, bits)

    pairs = Pairs(count_keys(rows, pair_keys, f"{path}/pairs"), bits, spread_from)
    shared_pairs = spark.sparkContext.broadcast(pairs)

    def triple_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for _, _, distinct, _, _, back, context, total in _triple_slices(
                    batch["text"], shared.value, shared_pairs.value):
                inner = total > 0
                keys, buckets = shared_pairs.value.triples(context[inner], total[inner], distinct[back[inner]] & LOW)
                yield keys, np.ones(len(keys), np.int64), buckets

    triples = count_keys(rows, triple_keys, f"{path}/triples", lambda _, sums: _classes(sums))

    def around_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        own = shared_pairs.value
        for bucket, _, keys, times in _chunks(batches, triples):
            first = own.first_pairs(keys, bucket)
            middle, seen = own.counts.at(first & 0xFFFFFFFF, first >> 32)
            last, last_seen = own.look_up((middle & LOW) << HALF | keys & LOW)
            for ids, roles in ((first[seen > 1], np.minimum(times, 3)[seen > 1] - 1), (last[last_seen > 1], 3)):
                yield ((ids & 0xFFFFFFFF) * 4 + roles).astype(np.uint64), np.ones(len(ids), np.int64), ids >> 32

    near_pairs = count_keys(_bucket_rows(spark, triples), around_pairs, f"{path}/around-pairs")
    start = vocabulary.size + 1

    def around_words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for bucket, begin, keys, seen in _chunks(batches, shared_pairs.value.counts):
            first, word = keys >> HALF, keys & LOW
            around, sums = near_pairs.arrays(bucket)
            part = slice(*np.searchsorted(around, np.array([begin, begin + len(keys)], np.uint64) * np.uint64(4)))
            before = around[part] % np.uint64(4) == 3
            ways = np.ones(len(keys), np.int64)
            ways[(around[part][before] >> np.uint64(2)).astype(np.int64) - begin] = sums[part][before]
            ways = np.where(first == start, seen, ways)
            one = np.ones(len(keys), np.int64)
            exact = (ways == 3) | (ways == 4)  # only the discounts need these apart
            for numbers, roles, counts in ((first, np.minimum(ways, 3) - 1, one), (word, 3 * one, one), (
                    first, 4 * one, ways), (first[exact], ways[exact] + 2, one[exact])):
                yield numbers * np.uint64(8) + roles.astype(np.uint64), counts, _number_bucket(numbers, bits)

    def word_notes(keys: np.ndarray, sums: np.ndarray) -> list[int]:
        roles = keys % np.uint64(8)
        before = sums[roles == 3]
        return [*(int(sums[roles == role].sum()) for role in (0, 1, 5, 6, 3)), *_classes(before), int((before >= 3).sum())]

    near_words = count_keys(_bucket_rows(spark, pairs.counts), around_words, f"{path}/around-words", word_notes)
    triple_classes = np.array([*triples.notes.values(), [0] * 5]).sum(axis=0)
    noted = np.array([*near_words.notes.values(), [0] * 11]).sum(axis=0)
    return TripleModel(vocabulary, pairs, triples, near_pairs, near_words, (
        _discounts(triple_classes), _discounts(noted[:5]), _discounts(noted[5:10])), int(noted[4]), noted[[5, 6, 10]])


def text_scores(documents: DataFrame, model: TripleModel) -> DataFrame:
    """log10 probabilities of every text, with the counts they rest on.

    Returns doc_id, n_tokens (words and one end), n_known (those seen in training),
    train_tokens, base_score (add-one smoothed single words) and score (the model's). Null
    and empty texts consist of their end. One row per input row; without any training text
    all words are equally unlikely.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # names and sizes of files, not the counts

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triple_model = shared.value
        vocabulary = triple_model.vocabulary
        for batch in batches:
            sums = np.zeros((4, batch.num_rows))
            for row, count, *words in _triple_slices(batch["text"], vocabulary, triple_model.pairs):
                base = np.log10((count + 1) / (vocabulary.tokens + vocabulary.size + 1))
                for total, value in zip(sums, (np.ones(len(row)), count > 0, base, triple_model.log_chances(*words))):
                    total += np.bincount(row, value, batch.num_rows)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], *(pa.array(x.astype(np.int64)) for x in sums[:2]),
                pa.array(np.full(batch.num_rows, vocabulary.tokens)), *(pa.array(x) for x in sums[2:])],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, "
                                  "n_known long, train_tokens long, base_score double, score double")


def held_out() -> Column:
    """Whether a document is kept from training, to measure the model on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))


def run_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under a model of those that are not held out."""
    documents = spark.read.parquet(table_path(root, "documents"))
    return text_scores(documents, train_model(documents.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
