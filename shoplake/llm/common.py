"""What the text operators share: the word rule, ASCII lower-casing, stored steps and hashed words.

A word is a run of characters other than the six ASCII white-space characters. Null
texts count as empty everywhere.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_work_dir

WORD = r"[^\x20\x09-\x0D]+"


def plain_text(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character as it is; null gives an empty text."""
    text = plain_text(text)
    # lower() is far quicker than translate() and does the same where all characters are ASCII.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_count(text: Column) -> Column:
    """Number of words in a text; null counts as empty.

    Where single spaces and line feeds are the only white space, words are counted by
    their separators, which takes a fifth of the time that matching the words does.
    """
    text = plain_text(text)
    spaced = F.replace(text, F.lit("\n"), F.lit(" "))
    irregular = F.contains(spaced, F.lit("  "))
    for other in "\t\v\f\r":
        irregular = irregular | F.contains(text, F.lit(other))
    edges = F.startswith(spaced, F.lit(" ")).cast("long") + F.endswith(spaced, F.lit(" ")).cast("long")
    separators = F.octet_length(spaced) - F.octet_length(F.replace(spaced, F.lit(" "), F.lit("")))
    return F.when(text == "", F.lit(0)).when(text.isin(" ", "\n"), F.lit(0)).when(
        irregular, F.regexp_count(text, F.lit(WORD))).otherwise(separators + 1 - edges).cast("long")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    Later steps then start from files that outlive any executor, with a short plan and a
    size that Spark knows when it picks a join.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Hashed words: a polynomial hash over the bytes of each word, for a whole Arrow column at once.
# With S the running sum of code(byte) * BASE**position, a word's hash is the difference of S
# between its ends, divided by BASE**start; BASE is odd, so it has an inverse modulo 2**64.

BASE = 0x9E3779B97F4A7C15
SLICE = 1 << 20
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (an invertible mix, so equal outputs mean equal inputs)."""
    keys = keys ^ (keys >> np.uint64(32))
    keys = keys * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(29))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return table(BASE), table(pow(BASE, -1, 1 << 64))


@cache
def byte_codes(lower: bool) -> np.ndarray:
    """A 64-bit code for each byte; with ``lower``, A-Z share the codes of a-z."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string column and the offset at which each text starts (and the last ends)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_slices(batch: pa.RecordBatch, size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The batch cut between rows into parts of about ``size`` bytes of column ``text``; a longer text is a part of its own."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch["text"]), 0), np.int64))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right"))
        end = max(end, start + 1)
        yield batch.slice(start, end - start)
        start = end


def hashed_words(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row number, hash) of every word in order, in slices of about a megabyte cut at white space."""
    space = IS_SPACE[data]
    begin = 0
    while begin < len(data):
        end = begin + SLICE
        if end < len(data):
            to_space = int(np.argmax(space[end:]))
            end = end + to_space if space[end + to_space] else len(data)
        end = min(end, len(data))
        blank = space[begin:end]
        edges = bounds[np.searchsorted(bounds, begin):np.searchsorted(bounds, end)] - begin
        after = np.concatenate([[True], blank[:-1]])
        after[edges] = True
        before = np.concatenate([blank[1:], [True]])
        before[edges[edges > 0] - 1] = True
        starts, ends = np.flatnonzero(~blank & after), np.flatnonzero(~blank & before) + 1
        size = SLICE * 2 if end - begin <= SLICE * 2 else end - begin
        powers, inverses = _powers(size)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes[data[begin:end]] * powers[:end - begin])])
        hashes = mixed((sums[ends] - sums[starts]) * inverses[starts])
        yield np.searchsorted(bounds, starts + begin, "right") - 1, hashes
        begin = end
