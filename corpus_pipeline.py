"""From raw documents to packed training sequences.

Each stage reads what the one before has kept, written as a table, and returns
documents with the same columns; the last one returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edimatch.llm import decontamination, language_id, near_duplicates, packing, repeated_passages
from edimatch.llm.jobs import read
from edimatch.llm.tables import stored

_PLACE, _KEY = "_place_in_corpus", "_key_of_row"


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in a language that can be told; texts without letters go."""
    return language_id.with_determined_language(docs, language_id.train(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = near_duplicates.jaccard_groups(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that stand in an earlier one; a document may end up empty.

    Documents that share an id follow each other in the order of their texts. Those
    without an id have no place in the order and stay as they are.
    """
    named = docs.where("doc_id IS NOT NULL")
    most = named.groupBy("doc_id").count().agg(F.coalesce(F.max("count"), F.lit(1))).first()[0]
    if most > 1:
        # Ids with room between them for all documents of one id.
        place = F.row_number().over(Window.partitionBy("doc_id").orderBy("text", F.xxhash64(F.struct("*"))))
        named = stored(named.withColumn(_PLACE, F.col("doc_id") * most + place - 1), "documents-with-repeated-ids")
    else:
        named = named.withColumn(_PLACE, F.col("doc_id"))
    placed = named.select(F.col(_PLACE).alias("doc_id"), "text")
    kept = repeated_passages.without_repeats(placed, decoded=True).select(F.col("doc_id").alias(_PLACE), F.col("kept").alias("text"))
    cut = named.drop("text").join(kept, _PLACE)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no item of the benchmark, whether they have an id of their own or not."""
    key = F.xxhash64("doc_id", "text")
    found = decontamination.contaminated_passages(docs.select(key.alias("doc_id"), "text"), read(spark, tables_dir, "benchmark"))
    keys = found.select(F.col("doc_id").alias(_PLACE)).distinct()
    return docs.withColumn(_KEY, key).join(keys, F.col(_KEY) == F.col(_PLACE), "left_anti").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where every word of the remaining documents goes."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark items", without_benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed sequences of the documents in ``tables_dir``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
