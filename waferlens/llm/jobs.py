"""Corpus jobs over the stored tables; each takes (spark, base_dir)."""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferlens.llm import decontamination, language, line_runs, quality, repeated_spans, shard_tree, simhash, subwords, token_alignment, toxicity, vector_search
from waferlens.llm.samples import held_out
from waferlens.sources.locations import table_path


#: From this score on a classifier's label counts as given.
ACCEPTED = 0.3


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _labels(spark: SparkSession, base_dir: str, name: str, folds: int, fold: int) -> DataFrame:
    """``id, label`` of the labelled rows that training may see."""
    labels = _read(spark, base_dir, "labels").select(F.col("doc_id").alias("id"), F.col(name).alias("label"))
    return labels.where(~held_out(F.col("id"), folds, fold) & F.col("label").isNotNull())


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("id"), "text")


def quality_model(spark: SparkSession, base_dir: str, docs: DataFrame) -> quality.QualityModel:
    """Learn text quality from four fifths of the labels."""
    return quality.train(_texts(docs), _labels(spark, base_dir, "quality", 5, 0))


def _scored(scored: DataFrame, folds: int, fold: int) -> DataFrame:
    return scored.select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance that each document is of good quality."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text")
    return _scored(quality.with_quality(docs, quality_model(spark, base_dir, docs)), 5, 0)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance that each document is toxic."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text")
    unlabelled = _texts(docs).where(~held_out(F.col("id"), 4, 2))
    model = toxicity.train(unlabelled, _labels(spark, base_dir, "toxic", 4, 2))
    return _scored(toxicity.with_toxicity(docs, model), 4, 2)


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main language of each document and its share of the words."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text", "lang")
    kept_out = held_out(F.col("doc_id"), 4, 2)
    model = language.train(docs.where(~kept_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    found = language.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", kept_out.alias("held_out"), "lang_pred", "score")


def piece_encoding(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Each document as vocabulary pieces, and whether decoding them returns its text."""
    pieces = subwords.load_pieces(model_file or subwords.default_model())
    docs = _read(spark, base_dir, "documents").select("doc_id", "text")
    both = subwords.with_decoded_text(subwords.with_piece_ids(docs, pieces), pieces)
    return both.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
                       (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the least id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read(spark, base_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and which items they belong to."""
    found = decontamination.find_benchmark_passages(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    n_hit = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"),
                        decontamination.is_contaminated(n_hit, F.col("n_words")).alias("contaminated"))


def repeated_span_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words removed from each document because a long run of them occurs elsewhere too."""
    return repeated_spans.repeated_span_report(_read(spark, base_dir, "documents")).withColumnRenamed("id", "doc_id")


def shard_assignment(spark: SparkSession, base_dir: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document, and its shard once one more has opened."""
    placed = shard_tree.assign_shards(_read(spark, base_dir, "documents"), shards)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def repeated_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines deleted from each document because they repeat earlier ones."""
    kept = line_runs.delete_repeated_runs(_read(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_deleted", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The nearest vectors to every twentieth one, by inner product."""
    vectors = vector_search.usable_vectors(_read(spark, base_dir, "embeddings"))
    found = vector_search.nearest_neighbours(vectors.where("id % 20 = 0"), vectors, vector_search.fit_index(vectors, k), k)
    return found.select("query_id", "rank", "vec_id", "score")


@cache
def _written(size: int, inside: bytes, last: bytes) -> np.ndarray:
    """The numbers below ``size`` as text, each with the sign ``inside`` behind it; then all of them with ``last``."""
    numbers = np.arange(size).astype(f"S{len(str(size - 1))}")
    return np.concatenate([np.char.add(numbers, inside), np.char.add(numbers, last)])


def groups_digest(found: token_alignment.Alignment) -> str:
    """SHA-256 of the groups' token ids, written as ``1,2|7;3|8,9``; nothing for no tokens."""
    if not len(found.a):
        return ""
    size = 1 << max(16, int(max(found.a.max(), found.b.max())).bit_length())
    n_a, n_b = found.sizes
    tables = _written(size, b",", b"|"), _written(size, b",", b";")
    parts = np.zeros(len(found.a) + len(found.b), tables[0].dtype)
    # The ids of one group stand together, those of the first tokenizer before those of the second.
    for table, ids, ends, sizes, before in ((tables[0], found.a, found.a_ends, n_a, found.b_ends - n_b), (tables[1], found.b, found.b_ends, n_b, found.a_ends)):
        last = np.zeros(len(ids), np.int64)
        last[ends - 1] = size
        parts[np.arange(len(ids)) + np.repeat(before, sizes)] = table[ids + last]
    return hashlib.sha256(parts.tobytes().replace(b"\0", b"")[:-1]).hexdigest()


def tokenizer_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers face each other in every document."""
    report = token_alignment.link_report(_read(spark, base_dir, "documents"), describe=groups_digest)
    return report.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("note").alias("groups_sha256"))
