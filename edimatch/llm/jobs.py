"""Corpus jobs over the stored tables: one function of ``(spark, tables_dir)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edimatch.llm import (
    decontamination,
    fill_in_middle,
    language_id,
    license_scan,
    near_duplicates,
    packing,
    periodic_runs,
    quality,
    repeated_passages,
    resharding,
    toxicity,
    url_filter,
    vector_search,
)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of the permitted lengths, with the pieces of documents in each."""
    return packing.pack_documents(read(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    model = language_id.train(docs.where(~language_id.is_held_out()))
    found = language_id.identify(docs, model)
    return found.select("doc_id", language_id.is_held_out().alias("held_out"), "lang_pred", "score", "spans")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by inner product of whole numbers."""
    vectors = read(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), vector_search.quantized("embedding").alias("vector")
    )
    return vector_search.top_k(vectors, F.col("id") % 50 == 0)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of documents that repeat benchmark items, also edited ones."""
    return decontamination.contaminated_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near copies that every document belongs to."""
    return near_duplicates.jaccard_groups(read(spark, tables_dir, "documents"))


def resharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents moved from 16 uneven shards by source to 24 shards of equal bytes."""
    docs = read(spark, tables_dir, "documents")
    by_source = F.pmod(F.crc32(F.col("source").cast("binary")), F.lit(16))
    return resharding.shard_digest(resharding.reshard(docs.withColumn("old_shard", by_source), "old_shard", 24))


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = read(spark, tables_dir, "documents")
    model = toxicity.train(toxicity.labelled_texts(docs, read(spark, tables_dir, "labels")))
    return toxicity.grade_documents(docs, model)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that stand earlier in the corpus."""
    cut = repeated_passages.without_repeats(read(spark, tables_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


#: Addresses of web pages that are known to be wanted or not.
PAGE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which web pages to take, by their address."""
    return url_filter.judge(read(spark, tables_dir, "pages"), PAGE_RULES)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that documents name or quote."""
    return license_scan.scan(read(spark, tables_dir, "documents"))


def fill_in_middle_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut for filling in the middle, with hashes of the result and of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(read(spark, tables_dir, "documents"))
    return made.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.original_text(made.form, made.output), 256).alias("restored_sha256"),
    )


def collapsed_run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of words of every document: how many, the longest, and hashes of all and of the text without repeats."""
    found = periodic_runs.collapse_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    return found.withColumn("longest", F.array_max(ranked)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good the text of every document is, learned from two thirds of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    scored = quality.score_documents(docs, quality.train(docs, labels.where(~language_id.is_held_out())))
    return scored.select("doc_id", language_id.is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
