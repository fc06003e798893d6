"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, sf_dir), reads everything its predecessor kept and
returns documents with their columns unchanged; the last one returns vocabulary
pieces. ``sf_dir`` holds the other tables: ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferlens.llm import decontamination, jobs, line_runs, quality, simhash, subwords
from waferlens.sources.locations import table_path
from waferlens.sources.tables import materialize, new_workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = quality.with_quality(docs, jobs.quality_model(spark, sf_dir, docs), out_col="_quality")
    return scored.where(F.col("_quality") >= jobs.ACCEPTED).select(docs.columns)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete lines that repeat earlier ones. Every document stays, ``n_chars`` follows its text."""
    kept = line_runs.delete_repeated_runs(docs)
    changed = F.col("n_deleted") > 0
    return kept.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
                           .cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the least id, null last.

    Documents without a word go: they are empty, or copies that have lost all their lines.
    """
    return simhash.drop_near_duplicates(docs.where(F.col("text").rlike(r"\S")))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that benchmark passages cover to a twentieth or more."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    found = decontamination.find_benchmark_passages(docs, benchmark)
    bad = found.where(decontamination.is_contaminated(F.size("hit_words"), F.col("n_words"))).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    return docs.join(bad, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("doc_id", "text") == F.col("_key")), "left_anti")


def encode_and_decode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document that is left as vocabulary pieces, and tell whether they decode to its text.

    Returns ``doc_id, piece_ids, n_pieces, round_trip``.
    """
    encoded = subwords.with_compared_piece_ids(docs.select("doc_id", "text"), subwords.load_pieces(subwords.default_model()))
    return encoded.select("doc_id", "encoded.piece_ids", F.size("encoded.piece_ids").alias("n_pieces"), "encoded.round_trip")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", delete_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_uncontaminated),
    ("SentencePiece encoding and decoding", encode_and_decode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored as Parquet and read again by the next stage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_workspace(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs
