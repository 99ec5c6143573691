"""Similarity join on word n-grams: documents whose sets of shingles overlap almost entirely.

Each shingle flips one bit of a sketch, so two sketches differ in at most as many bits as
their sets differ in shingles. How many that may be follows from the size of the sets. Sets
of a size band get sketches of two segments more than that, so two linked sets agree in at
least two segments and meet where they do. Pairs that meet are compared by a short sketch of
each set, then by the sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .common import byte_codes, hashed_words, mixed, stored, text_buffer, text_slices
from .components import connected_components

SHINGLE_WORDS = 3
PERCENT = 90
#: A band's sizes span this many steps of the largest ratio that linked sets can have.
BAND_STEPS = 3
#: Segments of the short sketch that all sets have alike.
BRIEF = 16
#: Rounds in which each meeting place compares its members with one of them only.
STAR_ROUNDS = 3


@cache
def band_starts(percent: int) -> np.ndarray:
    """The smallest set size of each band."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, int(np.ceil(starts[-1] * (100 / percent) ** BAND_STEPS))))
    return np.array(starts)


def segments(band: int, percent: int) -> int:
    """Segments of the band's sketches: two more than the shingles in which two linked sets of the band can differ."""
    largest = int(band_starts(percent)[band + 1]) - 1
    return 2 * largest * (100 - percent) // (100 + percent) + 2


def light_bits(percent: int) -> int:
    """Segments with at most this many bits agree too often by chance to meet at one alone: a quarter of the usual number."""
    return (100 + percent) // (8 * max(1, 100 - percent))


def sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` segments of 64 bits; each bit is the parity of the shingles that fall on it."""
    at = (shingles % np.uint64(size * 64)).astype(np.int64)
    return np.packbits((np.bincount(at, minlength=size * 64) & 1).astype(np.uint8), bitorder="little").view("<i8")


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles. A text with fewer words is one shingle, an empty one none."""
    found = list(hashed_words(*text_buffer(column), byte_codes(lower=True)))
    rows = np.concatenate([np.zeros(0, np.int64), *(r for r, _ in found)])
    hashes = np.concatenate([np.zeros(0, np.uint64), *(h for _, h in found)])
    starts = np.searchsorted(rows, np.arange(len(column) + 1))

    def combined(width: int) -> np.ndarray:
        total = np.full(max(0, len(hashes) - width + 1), width, np.uint64)
        for i in range(width):
            total = mixed(total * np.uint64(3) + hashes[i:i + len(total)])
        return total

    shingles = {width: combined(width) for width in range(1, words + 1)}
    widths = np.minimum(np.diff(starts), words).tolist()
    return [np.unique(shingles[w][a:b - w + 1]) if w else hashes[:0]
            for a, b, w in zip(starts[:-1].tolist(), starts[1:].tolist(), widths)]


def _set_number(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def described(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, node (a 64-bit number of the set; null if empty), and the set's short sketch, band and sketches.

    ``upper`` is the sketch for the next band, which sets large enough to have links there need.
    """
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    starts = band_starts(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = shingle_sets(part["text"], words)
                sizes = np.array([len(s) for s in sets])
                bands = np.searchsorted(starts, sizes, "right") - 1
                reach = sizes * 100 >= starts[bands + 1] * percent
                lists = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array(sizes), pa.array([_set_number(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([sketch(s, BRIEF) for s in sets], lists), pa.array(bands.astype(np.int32)),
                    pa.array([sketch(s, segments(b, percent)) if len(s) else None for s, b in zip(sets, bands)], lists),
                    pa.array([sketch(s, segments(b + 1, percent)) if len(s) and r else None
                              for s, b, r in zip(sets, bands, reach)], lists),
                ], ["doc_id", "n_shingles", "node", "brief", "band", "sketch", "upper"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(describe, f"doc_id {kind}, n_shingles long, node long, brief array<long>, band int, "
                           "sketch array<long>, upper array<long>")


def meeting_places(sets: DataFrame, percent: int) -> DataFrame:
    """place and node: where each set meets those that agree with it in a segment.

    Linked sets agree in two segments. If all those are light, the two meet at a pair of
    light segments.
    """
    def places(band: Column, bits: Column) -> Column:
        numbered = F.transform(bits, lambda s, i: F.struct(i.alias("i"), s.alias("s")))
        is_light = lambda x: F.bit_count(x["s"]) <= light_bits(percent)
        alone = F.transform(F.filter(numbered, lambda x: ~is_light(x)), lambda x: F.xxhash64(band, x["i"], x["s"]))
        light = F.filter(numbered, is_light)
        pairs = F.flatten(F.transform(light, lambda x: F.transform(
            F.filter(light, lambda y: y["i"] > x["i"]), lambda y: F.xxhash64(band, x["i"], x["s"], y["i"], y["s"]))))
        return F.concat(alone, pairs)

    own = sets.select("node", F.explode(places(F.col("band"), F.col("sketch"))).alias("place"))
    return own.union(sets.where("upper IS NOT NULL").select("node", F.explode(places(F.col("band") + 1, F.col("upper")))))


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether the sizes and short sketches of two sets (aliases of these names) leave room for a link."""
    a, b = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    apart = F.aggregate(F.zip_with(f"{x}.brief", f"{y}.brief", lambda p, q: F.bit_count(p.bitwiseXOR(q))),
                        F.lit(0), lambda p, q: p + q)
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (apart * (100 + percent) <= (a + b) * (100 - percent))


def joined_sets(documents: DataFrame, marked: DataFrame, words: int, percent: int) -> DataFrame:
    """node and component of the sets that links join with others.

    Every meeting place first compares its members with one of them; members that links
    join already need no more comparison with each other. In the end all members of a place
    that are not joined yet are compared, so no link between separate groups is lost.
    """
    sets = stored(marked.where("node IS NOT NULL").drop("doc_id").dropDuplicates(["node"]), "shingle-sets")
    places, short = meeting_places(sets, percent), sets.select("node", "n_shingles", "brief")
    shared = stored(places.groupBy("place").agg(F.min("node").alias("a"), F.max("node").alias("b"), F.count("*").alias("n")).where(
        "a < b"), "shared-places")
    crowded = stored(places.join(shared.where("n > 2").select("place"), "place"), "crowded-places")
    pairs = _near(shared.where("n = 2").select("a", "b").distinct(), short, percent)
    involved = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).union(crowded.select("node")).distinct(),
                      "involved-sets")
    full = stored(_full_sets(documents, marked, involved, words), "full-sets")
    groups = _regrouped(involved.withColumn("component", F.col("node")), _verified(pairs, full, percent))
    turn, last = 0, False
    while not last:
        open_ = stored(_open_places(crowded, groups), "open-places")
        if open_.isEmpty():
            break
        near = _near(_starred(open_, turn), short, percent)
        turn, last = turn + 1, turn == STAR_ROUNDS or near.isEmpty()
        if last:
            near = _crossed(open_, short, percent)
        groups = _regrouped(groups, _verified(near, full, percent))
    return groups


def _regrouped(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after links between their members have joined some."""
    a, b = (groups.select(F.col("node").alias(c), F.col("component").alias(f"{c}_group")) for c in "ab")
    merged = connected_components(links.join(a, "a").join(b, "b").select(F.col("a_group").alias("a"), F.col("b_group").alias("b")))
    return stored(groups.join(merged.withColumnsRenamed({"node": "old", "component": "new"}), F.col("component") == F.col("old"),
                              "left").select("node", F.coalesce("new", "component").alias("component")), "groups")


def _starred(open_: DataFrame, turn: int) -> DataFrame:
    """Pairs of each place's members with one of them, which another turn chooses anew."""
    centres = open_.groupBy("place").agg(F.max_by(F.struct("node", "component"), F.xxhash64("node", F.lit(turn))).alias("centre"))
    return open_.join(centres, "place").where("component <> centre.component").select(
        F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct()


def _near(pairs: DataFrame, short: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sizes and short sketches leave room for a link."""
    return stored(pairs.join(short.alias("x"), F.col("a") == F.col("x.node")).join(
        short.alias("y"), F.col("b") == F.col("y.node")).where(_may_link("x", "y", percent)).select("a", "b"), "near-sets")


def _crossed(open_: DataFrame, short: DataFrame, percent: int) -> DataFrame:
    """Near pairs of all members of a place that belong to different groups.

    A set's sketch recurs at each of its places and compresses well, so files say little
    about the size in memory: the join must not be planned as a broadcast.
    """
    members = open_.join(short, "node")
    return stored(members.alias("x").join(members.alias("y").hint("merge"), (F.col("x.place") == F.col("y.place")) & (
        F.col("x.component") < F.col("y.component")) & _may_link("x", "y", percent)).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), "near-sets")


def _full_sets(documents: DataFrame, marked: DataFrame, involved: DataFrame, words: int) -> DataFrame:
    """node and shingles (64-bit hashes) of the involved sets, taken from one document of each."""
    ids = stored(marked.join(involved, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("id")).select(
        "id").distinct(), "involved-ids")
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(
        ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").select("text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = [s for s in shingle_sets(part["text"], words) if len(s)]
                yield pa.RecordBatch.from_arrays([pa.array([_set_number(s) for s in sets], pa.int64()), pa.array(
                    [s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "shingles"])

    return rows.mapInArrow(read, "node long, shingles array<long>").join(involved, "node", "left_semi").dropDuplicates(["node"])


def _verified(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    both = F.size(F.array_intersect("x.shingles", "y.shingles"))
    either = F.size("x.shingles") + F.size("y.shingles") - both
    return stored(pairs.join(full.alias("x"), F.col("a") == F.col("x.node")).join(
        full.alias("y"), F.col("b") == F.col("y.node")).where(both * 100 >= either * percent).select("a", "b"), "links")


def _open_places(crowded: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of places that hold sets of several groups, each with its component."""
    members = crowded.join(groups, "node")
    several = members.groupBy("place").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return members.join(several.select("place"), "place")


def similar_groups(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Every document's number of distinct shingles and the smallest doc_id that links reach.

    Two documents link when their common shingles are at least ``percent`` of all they have
    together. Words are compared after lower-casing A-Z. A text with fewer words than a
    shingle is one shingle; null, empty and blank texts have none and link with nothing.
    Returns doc_id, n_shingles and component_id, one row per input row. Equal sets are one
    node, so copies are never paired. component_id ignores null ids. An empty table gives no rows.
    """
    marked = stored(described(documents, words, percent), "described")
    groups = joined_sets(documents, marked, words, percent)
    members = stored(marked.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first_id")).join(
        groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "members")
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = stored(members.join(smallest, "component").select("node", "component_id"), "similar-groups")
    return marked.select("doc_id", "n_shingles", "node").join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def run_similarity_join(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of documents that share at least nine tenths of their shingles."""
    return similar_groups(spark.read.parquet(table_path(root, "documents")))
