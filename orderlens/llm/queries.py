"""The corpus operators applied to the tables of one folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import byte_repeats, decontamination, languages, mixing, near_duplicates, outliers, perplexity, private_data, sharding, substrings, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def outlier_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return outliers.judge(docs, outliers.fit_groups(docs)).select(
        "doc_id", *(f"verdict.{c}" for c in (*outliers.COUNTS[:5], "base_failed", "kept", "distance", "n_upper")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document, beside the targets."""
    sized = mixing.stored(
        _table(spark, folder, "documents")
        .select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
        .withColumn("key", mixing.row_key(F.col("doc_id"), F.col("source"), F.col("size"))), "mix-sizes")
    plan = mixing.plan_mix(sized)
    by_source = plan.select(F.struct(*plan.columns).alias("plan"))
    taken = F.when(F.col("size") > 0, mixing.copies(F.col("size"), F.col("key"), F.col("plan")) * F.col("size"))
    return (sized.join(by_source, F.col("source").eqNullSafe(F.col("plan.source")))
            .select("doc_id", "size", "plan.source_size", "plan.target", F.coalesce(taken, F.lit(0)).cast("long").alias("taken")))


def balanced_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, by near equal bytes."""
    text = F.col("text")
    keyed = sharding.stored(_table(spark, folder, "documents").select(
        "doc_id", sharding.byte_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        sharding.sort_key(text, F.col("doc_id")).alias("key")), "shard-input")
    placed = sharding.assign_shards(keyed, shards, size="size", key="key")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, those removed as repeats of an earlier one, and a digest of the rest."""
    kept = substrings.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document over links of 80% similarity in two-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=2, percent=80)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that occur in a benchmark item in runs of ten, and which items those are."""
    measured = decontamination.measure_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return measured.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                           F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def _remainder(divisor: int) -> Column:
    """A fixed, even split of the documents by id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def trusted_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good, and whether it is kept."""
    trusted = _table(spark, folder, "labels").where("quality = 1")
    return perplexity.score_quality(_table(spark, folder, "documents").select("doc_id", "text", "lang"), trusted)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model of three quarters of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    found = languages.identify(F.col("text"), languages.fit_languages(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a classifier of two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    model = toxicity.fit_toxicity(docs.where(~held_out), _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.CUT).cast("int"))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the fixed formats, their digest, and all spans found."""
    found = private_data.find_private_data(_table(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind_at"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, at))).cast("long").alias(f"n_{kind}") for at, kind in enumerate(private_data.FIXED)]
    return found.select("doc_id", *counts, F.sha2(private_data.listed(F.col("base")), 256).alias("base_sha256"),
                        private_data.listed(F.col("spans")).alias("spans"), F.size("spans").cast("long").alias("n_spans"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document, those removed as repeats of an earlier one, and a digest of the rest."""
    kept = byte_repeats.remove_byte_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
