"""A search index over each shop's catalog: which products a word finds, and how well each matches.

Upper and lower case, accents and repeated rows make no difference. A match counts more the
rarer the word is in the shop, the more often the product's texts hold it, and the shorter
those texts are (Okapi BM25).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .profiling import canonical_tenant

SATURATION, LENGTH_WEIGHT = 1.2, 0.75
WORDS = "tenant string, product_id string, word string, occurrences bigint, length bigint"
INDEX = "tenant string, word string, product_id string, occurrences bigint, score double"


@F.pandas_udf(StringType())
def _decomposed(texts: pd.Series) -> pd.Series:
    """Letters and their accents as separate characters, which Spark has no function for."""
    return texts.str.normalize("NFD")


def search_words(text: Column) -> Column:
    """The runs of letters and digits in ``text``, lower-cased and without accents, in order."""
    plain = F.lower(F.regexp_replace(_decomposed(text), r"\p{M}+", ""))
    return F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def product_words(products: DataFrame) -> DataFrame:
    """How often each word stands in a product's distinct names and descriptions, and the words of the product in all.

    A product without any word has one row, whose word is null.
    """
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("text")) for c in ("name", "description")])
    texts = products.select(canonical_tenant().alias("tenant"), "product_id", F.inline(fields)).distinct()
    counted = texts.select("tenant", "product_id", F.explode_outer(search_words(F.col("text"))).alias("word")).groupBy(
        "tenant", "product_id", "word").agg(F.count("word").alias("occurrences"))
    product = Window.partitionBy("tenant", "product_id")
    has_word = F.max(F.col("word").isNotNull()).over(product)
    return counted.withColumns({"length": F.sum("occurrences").over(product), "has_word": has_word}).where(
        "word IS NOT NULL OR NOT has_word").drop("has_word")


def scored_words(words: DataFrame) -> DataFrame:
    """The index rows for what ``product_words`` found."""
    shops = words.groupBy("tenant", "product_id").agg(F.max("length").alias("length")).groupBy("tenant").agg(
        F.count("*").alias("products"), F.avg("length").alias("mean_length")).alias("s")
    found = words.where("word IS NOT NULL").alias("w")
    holders = found.groupBy("tenant", "word").agg(F.count("*").alias("holders")).alias("h")
    rarity = F.log1p((F.col("products") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    relative_length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("w.length") / F.col("mean_length")
    weight = (SATURATION + 1) * F.col("occurrences") / (F.col("occurrences") + SATURATION * relative_length)
    return found.join(holders, F.expr("w.tenant <=> h.tenant AND w.word = h.word")).join(
        shops, F.expr("w.tenant <=> s.tenant")).select(
        "w.tenant", "w.word", "w.product_id", "w.occurrences", (rarity * weight).alias("score"))


def build_search_index(products: DataFrame, folder: str) -> DataFrame:
    """Write the index of ``products`` into the new folder ``folder`` and return it.

    Rows are stored in the order of shop and word, so a search reads only the files that
    may hold its words, and a word that most products share spreads over several files.
    """
    spark = products.sparkSession
    product_words(products).write.parquet(f"{folder}/words")
    scored_words(spark.read.schema(WORDS).parquet(f"{folder}/words")).repartitionByRange(
        "tenant", "word", "product_id").sortWithinPartitions("tenant", "word", "product_id").write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def search(index: DataFrame, tenant: str | None, text: str, limit: int = 10) -> DataFrame:
    """The shop's best matches for ``text``: product_id and the summed score of the words found, best first."""
    asked = index.sparkSession.range(1).select(F.explode(search_words(F.lit(text))).alias("word")).distinct()
    words = [r.word for r in asked.collect()]
    return index.where(F.col("tenant").eqNullSafe(F.lit(tenant)) & F.col("word").isin(words)).groupBy("product_id").agg(
        F.sum("score").alias("score")).orderBy(F.desc("score"), "product_id").limit(limit)
