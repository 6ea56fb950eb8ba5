"""Corpus jobs: each applies one operator to the whole stored tables.

Every function takes the session and a folder that holds ``documents.parquet``
(and ``benchmark.parquet`` or ``labels.parquet`` where it needs them) and returns
one row per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.llm import (
    decontamination,
    hard_negatives,
    importance_sampling,
    language_model,
    line_dedup,
    packing,
    passage_dedup,
    quality_classifier,
    quality_rules,
    simhash,
    token_files,
    toxicity,
)
from ridestar.llm.bpe import BpeColumns
from ridestar.llm.common import crc32_bucket, read, stored
from ridestar.session import run_folder


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts without the lines that many sites share."""
    rows = line_dedup.remove_widespread_lines(read(spark, data_dir, "documents"))
    return rows.select("document.doc_id", "n_lines", "n_removed", "document.text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    rows = decontamination.find_passages(documents, read(spark, data_dir, "benchmark"))
    n_hit = F.size("found.hits").cast("long")
    return rows.select(
        "document.doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form measures of each document and whether the quality rules keep it."""
    rows = quality_rules.judged(read(spark, data_dir, "documents"), carried=["doc_id"])
    return rows.select("document.doc_id", *quality_rules.MEASURES, "base_failed", "kept")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("value")), 16, "0").alias("fingerprint"), "component_id")


def encoded(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``document`` (all its columns), its token ``ids`` and the text ``decoded`` from them."""
    tokens = BpeColumns(spark).ids_and_text(F.col("text")).alias("tokens")
    return documents.select(F.struct("*").alias("document"), tokens).select("document", "tokens.ids", "tokens.decoded")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digests of each document's token ids and of the text decoded from them."""
    rows = encoded(spark, read(spark, data_dir, "documents").select("doc_id", "text"))
    return rows.select(
        "document.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of each document's ids in newly written token files."""
    path = f"{run_folder(spark, 'token-files')}/ids"
    token_files.write_tokens(read(spark, data_dir, "documents"), path)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def _learnable_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Two thirds of the labels; those of the last third only serve to test a model."""
    labels = read(spark, data_dir, "labels").where(crc32_bucket("doc_id", 3) != 1)
    return labels.select("doc_id", F.col(label).alias("label"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, from a model trained on the learnable labels."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, _learnable_labels(spark, data_dir, "toxic"))
    held_out = (crc32_bucket("doc_id", 3) == 1).alias("held_out")
    rows = documents.select("doc_id", held_out, toxicity.scored_by(model, F.col("text"), spark).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, from a model trained on the learnable labels."""
    documents = read(spark, data_dir, "documents").select("doc_id", quality_classifier.statistics("text").alias("statistics"))
    labels = _learnable_labels(spark, data_dir, "quality")
    rows = quality_classifier.classify(stored(documents, "document-statistics"), labels)
    held_out = (crc32_bucket("document.doc_id", 3) == 1).alias("held_out")
    return rows.select("document.doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document, from a model that learns from six sevenths of them."""
    held_out = crc32_bucket("doc_id", 7) == 2
    documents = read(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("training"))
    rows = language_model.score_texts(documents)
    return rows.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in earlier documents, and a digest of the rest."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    rows = passage_dedup.remove_repeated_passages(documents)
    digest = F.sha2("cut.rest", 256).alias("kept_sha256")
    return rows.select("document.doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", digest)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of each document towards the benchmark's words, and the order in which a tenth of them is drawn."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    rows = importance_sampling.resample(documents, read(spark, data_dir, "benchmark"), carried=["doc_id"])
    return rows.select("document.doc_id", "n_features", "weight", "score", "rank")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of each document's pieces in sequences of a fixed size."""
    pieces = packing.pack(read(spark, data_dir, "documents"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh vector has its label moved on by one first."""
    embeddings = read(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(embeddings.withColumn("label", label), F.col("vec_id") % 100 == 0)
