"""Near-duplicate detection with SimHash fingerprints.

Fingerprints within a few differing bits of each other are found without comparing all
pairs. A fingerprint's 64 bits form 32 segments of two bits, and the number of set bits
per segment is a point whose Manhattan distance to another never exceeds the number of
differing bits. The segments fall into a few blocks. Points within distance d differ in
at most d blocks, so they share a grid cell over some choice of the other blocks; pairs
that do are then checked on the fingerprints themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .common import plain_text, stored
from .components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
BLOCKS = 7
#: A cell with more fingerprints than this is searched by flipping bits, whose cost does not grow with its pairs.
CROWDED_CELL = 4000
EVEN_BITS = 0x5555555555555555


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """The SimHash of a text's word shingles: each bit is 1 if set in over half of the shingles' XXH64 hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-shingle_words]]).tolist() if len(words) > shingle_words else [0]
    stops = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, stops)], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a long) of every document; a text without words gives 0."""
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in batch["text"]),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return rows.mapInArrow(compute, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def segment_counts(fingerprint: Column) -> Column:
    """Set bits per two-bit segment, written as 00, 01 or 11, so that differing bits add up to the Manhattan distance."""
    shifted = F.shiftrightunsigned(fingerprint, 1)
    some = fingerprint.bitwiseOR(shifted).bitwiseAND(F.lit(EVEN_BITS))
    both = fingerprint.bitwiseAND(shifted).bitwiseAND(F.lit(EVEN_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _block_masks(blocks: int) -> list[int]:
    return [sum(3 << (2 * int(s)) for s in part) for part in np.array_split(np.arange(32), blocks)]


def _bit_flips(max_bits: int) -> list[int]:
    """Every way to flip at most half of ``max_bits`` (rounded up) of 64 bits."""
    return [_signed(sum(1 << b for b in bits))
            for size in range((max_bits + 1) // 2 + 1) for bits in combinations(range(64), size)]


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS,
               crowded: int = CROWDED_CELL) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that join all those at most ``max_bits`` bits apart.

    Each pair in a grid cell is reported once, by the first cell that it shares. Cells
    with more than ``crowded`` members are left out of the join: their members meet at the
    fingerprints halfway between them instead, each linked to the smallest member that
    reaches the same halfway point. Such points lie within ``max_bits`` of each other for
    an even ``max_bits``; an odd one is checked again. No link is lost or added, as far as
    what is reachable goes.

    Each fingerprint fans out into dozens of cells, which Spark's size estimates leave out:
    the joins ask for a sort-merge, or it would broadcast all cells through the driver.
    """
    if not 0 <= max_bits < blocks <= 32:
        raise ValueError("max_bits must be below the number of blocks, which is 32 at most")
    masks = _block_masks(blocks)
    shared = list(combinations(range(blocks), blocks - max_bits))
    point = segment_counts(F.col("fingerprint"))
    cells = distinct.select("fingerprint", F.posexplode(F.array(*[
        point.bitwiseAND(F.lit(_signed(sum(masks[b] for b in choice)))) for choice in shared])).alias("choice", "cell"))
    full = stored(cells.groupBy("choice", "cell").count().where(F.col("count") > crowded).select("choice", "cell"),
                  "crowded-cells")
    has_crowded = not full.isEmpty()
    if has_crowded:
        in_crowded = cells.join(full, ["choice", "cell"], "left_semi").select("fingerprint").distinct()
        cells = cells.join(full, ["choice", "cell"], "left_anti")
    a, b = F.col("x.fingerprint"), F.col("y.fingerprint")
    apart = segment_counts(a).bitwiseXOR(segment_counts(b))
    # The first shared choice takes the lowest equal blocks: below its last block, no other block is equal.
    equal_so_far = F.array(*[F.lit(_signed(m)) for m in masks])
    last = F.element_at(F.array(*[F.lit(choice[-1] + 1) for choice in shared]), F.col("x.choice") + 1)
    equal = F.size(F.filter(F.slice(equal_so_far, F.lit(1), last), lambda m: apart.bitwiseAND(m) == 0))
    links = cells.alias("x").join(cells.alias("y").hint("merge"), (
        (F.col("x.choice") == F.col("y.choice")) & (F.col("x.cell") == F.col("y.cell")) & (a < b)
        & (F.bit_count(apart) <= max_bits) & (F.bit_count(a.bitwiseXOR(b)) <= max_bits)
        & ((equal == blocks - max_bits) if not has_crowded else F.lit(True)))).select(a.alias("a"), b.alias("b"))
    if not has_crowded:
        return links
    flips = F.array(*[F.lit(m) for m in _bit_flips(max_bits)])
    halfway = in_crowded.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("halfway"))
    if max_bits % 2:
        met = halfway.alias("x").join(halfway.alias("y").hint("merge"), "halfway").where(
            (a < b) & (F.bit_count(a.bitwiseXOR(b)) <= max_bits)).select(a.alias("a"), b.alias("b"))
    else:
        first = halfway.groupBy("halfway").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n"))
        met = halfway.join(first.where("n > 1").hint("merge"), "halfway").where("a < fingerprint").select(
            "a", F.col("fingerprint").alias("b"))
    return links.union(met).distinct()


def near_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id that links of at most ``max_bits`` bits reach.

    Returns doc_id, fingerprint (16 lower-case hex digits) and component_id, one row per
    input row. Documents with equal fingerprints are one node of the link graph, so copies
    are never paired. Texts that are null, empty or blank have fingerprint zero and link
    like any other. Rows that repeat a doc_id are treated alike; component_id ignores null
    ids and is null where a group has no other. An empty table gives no rows.
    """
    marked = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    labels = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    members = distinct.join(labels.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = stored(members.join(smallest.hint("merge"), "component").select("fingerprint", "component_id"), "near-groups")
    return marked.join(groups.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one left of each near-duplicate group, the smallest doc_id; rows without an id stay.

    Rows are told apart by doc_id and text together, so a doc_id that recurs with another
    text loses only the text that is a copy. Rows that repeat both share their fate.
    """
    row = F.struct("doc_id", F.md5(plain_text(F.col("text"))).alias("digest"))
    groups = near_groups(documents.where("doc_id IS NOT NULL").select(row.alias("doc_id"), "text"), shingle_words, max_bits)
    copies = stored(groups.where("doc_id <> component_id").select("doc_id.*").distinct(), "near-copies")
    return documents.alias("d").join(copies.alias("c"), (F.col("d.doc_id") == F.col("c.doc_id")) & (
        F.md5(plain_text(F.col("d.text"))) == F.col("c.digest")), "left_anti").select("d.*")


def run_simhash_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_groups(spark.read.parquet(table_path(root, "documents")))
