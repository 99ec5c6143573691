"""Prepares the documents table for training: filter, de-duplicate, mix and encode.

Each stage takes the documents that the one before kept, as written Parquet, and all but
the last return the same columns. ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.common import stored
from shoplake.llm.exact_dedup import drop_exact_copies
from shoplake.llm.mixing import mixed_documents
from shoplake.llm.pieces import default_model_path, encode_documents, load_pieces
from shoplake.llm.quality import drop_low_quality
from shoplake.llm.simhash import drop_near_copies
from shoplake.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, learnt from the ``labels`` table."""
    return drop_low_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the largest doc_id."""
    return drop_exact_copies(docs, keep_largest=True)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with near-equal fingerprints, the smallest doc_id."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn to the sources' target weights, some of them twice, in shuffled shards."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document of the mix."""
    return encode_documents(docs, load_pieces(default_model_path()))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_distinct),
    ("simhash near-dedup", keep_dissimilar),
    ("source mixing", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-stage")
    return docs
