"""Mixing document sources to target weights.

Each source's documents fall into a fixed number of hashed blocks. A source is drawn block
by block in a random order until it has given its target number of words, a second time
around where the target exceeds the source. The drawn blocks of all sources are then dealt
to output shards by a splitting tree: each node splits its block counts between its two
halves by a multivariate hypergeometric draw, as if all blocks had been shuffled and cut,
yet only counts per source are handled. Everything is a function of the seed and the rows,
so a rerun or a recomputed task gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .common import stored, word_count

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_REPEATS = 2
BLOCKS = 1024
SHARDS = 16
#: Times that a source's remaining blocks are gone through to fill up its target.
FILLS = 4


def _random(seed: int, *parts: Column | str) -> Column:
    """A number from 0 to 1 that depends on the seed and the parts alone."""
    return F.pmod(F.xxhash64(F.lit(seed), *parts), F.lit(1 << 52)) / float(1 << 52)


def _block(blocks: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(blocks)).cast("int")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sizes`` (one row per source: source, source_size) with each source's target in words.

    Sources in code-point order, null last, take the weights in turn. Targets add up to
    ``share`` times all words; one that would exceed ``max_repeats`` times its source stops
    there, and the others share the rest by weight. The windows cover one row per source.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    limit = F.col("source_size") * float(max_repeats)
    everything = Window.partitionBy()
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn(
        "limit", limit).withColumn("order", F.row_number().over(
            Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())))
    before = Window.orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy("order").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # What one unit of weight gets if all sources that reach their limit sooner have stopped there.
    unit = (F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
            ) / F.sum("weight").over(onward)
    open_unit = F.when(F.col("limit") > F.col("weight") * F.col("unit"), F.struct("order", "unit"))
    return ranked.withColumn("unit", unit).withColumn("level", F.min(open_unit).over(everything)["unit"]).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("weight") * F.col("level"), "limit")).alias("target"))


def _split(seed: int) -> Column:
    """Blocks per source that go to the left half of a node: draws from an urn holding all of the node's blocks."""
    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda n, q: n + q["blocks"])
    wanted = F.round(total * F.floor(F.col("shards") / 2) / F.col("shards")).cast("long")

    def draw(state: Column, quota: Column) -> Column:
        def one(urn: Column, i: Column) -> Column:
            goes_left = _random(seed, F.col("first"), F.col("shards"), quota["source"], i) * urn["rest"] < urn["need"]
            return F.struct((urn["need"] - goes_left.cast("long")).alias("need"), (urn["rest"] - 1).alias("rest"))

        urn = F.aggregate(F.sequence(F.lit(1).cast("long"), quota["blocks"]),
                          F.struct(state["need"].alias("need"), state["rest"].alias("rest")), one)
        drawn = F.transform(F.array(urn), lambda u: F.struct(
            u["need"].alias("need"), u["rest"].alias("rest"),
            F.concat(state["taken"], F.array(state["need"] - u["need"])).alias("taken")))
        return F.when(quota["blocks"] > 0, drawn[0]).otherwise(F.struct(
            state["need"].alias("need"), state["rest"].alias("rest"),
            F.concat(state["taken"], F.array(F.lit(0).cast("long"))).alias("taken")))

    start = F.struct(wanted.alias("need"), total.alias("rest"), F.array().cast("array<bigint>").alias("taken"))
    return F.aggregate("quotas", start, draw)["taken"]


def shard_quotas(quotas: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Deal each source's ``blocks`` (columns source, blocks) to shards; returns shard, source and blocks."""
    nodes = quotas.groupBy().agg(F.array_sort(F.collect_list(F.struct(
        "source", F.col("blocks").cast("long").alias("blocks")))).alias("quotas")).select(
        F.lit(0).alias("first"), F.lit(shards).alias("shards"), "quotas")
    for _ in range((shards - 1).bit_length()):
        half = F.floor(F.col("shards") / 2).cast("int")
        given = lambda sign: F.zip_with("quotas", "left", lambda q, n: F.struct(
            q["source"].alias("source"), (n if sign > 0 else q["blocks"] - n).alias("blocks")))
        whole = F.struct("first", "shards", "quotas")
        halves = F.array(
            F.struct(F.col("first"), half.alias("shards"), given(1).alias("quotas")),
            F.struct((F.col("first") + half).alias("first"), (F.col("shards") - half).alias("shards"),
                     given(-1).alias("quotas")))
        nodes = nodes.withColumn("left", F.when(F.col("shards") > 1, _split(seed))).select(
            F.explode(F.when(F.col("shards") > 1, halves).otherwise(F.array(whole))).alias("node")).select("node.*")
    return nodes.select(F.col("first").alias("shard"), F.inline("quotas")).where("blocks > 0")


def block_draws(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                max_repeats: int = MAX_REPEATS, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """For every source and block of ``sized`` (source, block, size): the shards that receive it, once per draw.

    Returns source, block, source_size, target and shards (an empty array for blocks not
    drawn). All windows cover blocks, of which a source has a fixed number, never documents.
    """
    blocks = stored(sized.groupBy("source", "block").agg(F.sum("size").alias("words")), "mix-blocks")
    targets = stored(source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")),
                                    weights, share, max_repeats), "mix-targets")
    blocks = blocks.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source"))).select(
        "b.*", "source_size", "target")
    of_source = Window.partitionBy("source")
    in_order = Window.partitionBy("source").orderBy("round", "place", "block")
    turns = blocks.withColumn("round", F.explode(F.sequence(F.lit(1), F.lit(max_repeats)))).withColumn(
        "place", _random(seed, F.lit("draw"), "source", "block", "round"))
    turns = turns.withColumn("taken", F.lit(False))
    # Blocks are taken in order while they fit; a large one that does not fit is passed over for later ones.
    for _ in range(FILLS):
        turns = turns.withColumn("gap", F.col("target") - F.coalesce(
            F.sum(F.when(F.col("taken"), F.col("words"))).over(of_source), F.lit(0))).withColumn(
            "fits", ~F.col("taken") & (F.col("words") <= F.col("gap"))).withColumn(
            "so_far", F.sum(F.when(F.col("fits"), F.col("words"))).over(in_order)).withColumn(
            "taken", F.col("taken") | (F.col("fits") & (F.col("so_far") <= F.col("gap"))))
    drawn = turns.where("taken").withColumn("rank", F.row_number().over(
        of_source.orderBy(_random(seed, F.lit("deal"), "source", "block", "round"), "block")))
    drawn = stored(drawn.select("source", "block", "rank"), "mix-draws")
    dealt = shard_quotas(drawn.groupBy("source").agg(F.count("*").alias("blocks")), shards, seed)
    upto = F.sum("blocks").over(Window.partitionBy("source").orderBy("shard"))
    slots = dealt.withColumn("upto", upto).select("source", "shard", F.explode(
        F.sequence(F.col("upto") - F.col("blocks") + 1, F.col("upto"))).alias("rank"))
    given = drawn.alias("d").join(slots.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (
        F.col("d.rank") == F.col("s.rank"))).groupBy("d.source", "block").agg(
        F.array_sort(F.collect_list("shard")).alias("shards"))
    return stored(blocks.alias("b").join(given.alias("g"), F.col("b.source").eqNullSafe(F.col("g.source")) & (
        F.col("b.block") == F.col("g.block")), "left").select(
        "b.source", "b.block", "source_size", "target",
        F.coalesce("shards", F.array().cast("array<int>")).alias("shards")), "mix-plan")


def mix_plan(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
             max_repeats: int = MAX_REPEATS, shards: int = SHARDS, blocks: int = BLOCKS, seed: int = 0) -> DataFrame:
    """What the mix takes of every document.

    Returns doc_id, size (its words), source_size, target (its source's), taken (words
    taken, repeats counted) and shards (where each copy goes), one row per input row. A
    null text has size 0; documents without a source form a source of their own; rows that
    repeat a doc_id share a block; a source without words has target 0. An empty table gives
    no rows.
    """
    sized = stored(documents.select("doc_id", F.col("source").cast("string").alias("source"), word_count(
        F.col("text")).alias("size"), _block(blocks, seed).alias("block")), "document-sizes")
    plan = block_draws(sized, weights, share, max_repeats, shards, seed)
    return sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (
        F.col("d.block") == F.col("p.block"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def mixed_documents(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                    max_repeats: int = MAX_REPEATS, shards: int = SHARDS, blocks: int = BLOCKS,
                    seed: int = 0) -> DataFrame:
    """The mix itself: every drawn copy of every document, grouped by shard and shuffled within it.

    All columns stay as they are. A shard is spread over several partitions, as many as
    the session shuffles into, so none has to hold a whole shard.
    """
    sized = documents.select(F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
                             _block(blocks, seed).alias("block"))
    plan = block_draws(sized, weights, share, max_repeats, shards, seed)
    drawn = plan.select("source", "block", F.posexplode("shards").alias("copy", "shard"))
    rows = documents.select(F.struct("*").alias("document"), F.col("source").cast("string").alias("source"),
                            "doc_id", _block(blocks, seed).alias("block"))
    place = _random(seed, F.lit("place"), "doc_id", "copy")
    parts = max(1, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)
    return rows.alias("d").join(drawn.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (
        F.col("d.block") == F.col("p.block"))).select("document", "shard", place.alias("place")).repartition(
        parts * shards, "shard", F.floor(F.col("place") * parts)).sortWithinPartitions("shard", "place").select(
        "document.*")


def run_source_mixing(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all documents takes of each, with sources weighted 5, 2 and 1 in turn."""
    return mix_plan(spark.read.parquet(table_path(root, "documents")))
