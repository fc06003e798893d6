"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

A document's 64-bit fingerprint holds, per bit, the majority over the XXH64
hashes of its word shingles. Two fingerprints at most ``max_bits`` apart share
at least one variant within ``max_bits / 2`` flipped bits of each. So every
distinct fingerprint emits all such variants; fingerprints that meet on a
variant are compared, and those close enough are linked. A variant is met by no
more fingerprints than lie within its ball (65 for two bits), whatever the
data, and they are all linked to the least of them, not pair by pair.

Equal fingerprints are one vertex, so thousands of copies cost one row. Null
and blank texts have fingerprint zero and are linked like any other. Every
input row gives one result row; rows that repeat an id are rows of their own.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferlens.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text; A-Z count as a-z, words end at ASCII blanks."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                       zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist(), strict=True)], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fingerprint`` (the 64 bits as a signed long) of every row."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def hashed(batches):
        for batch in batches:
            out = np.array([simhash(t.as_py() or b"", shingle_words) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out.view(np.int64))], ["id", "fingerprint"])

    return source.mapInArrow(hashed, f"id {docs.schema[id_col].dataType.simpleString()}, fingerprint long")


def _flips(bits: int) -> list[int]:
    """Every signed 64-bit mask with at most ``bits`` bits set."""
    masks = [sum(1 << b for b in chosen) for n in range(bits + 1) for chosen in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints at most ``max_bits`` (an even number) apart."""
    if max_bits % 2:
        raise ValueError("max_bits must be even, so that both fingerprints can go half the way")
    ball = distinct.select("fingerprint", F.explode(F.array(*[F.lit(m).cast("long") for m in _flips(max_bits // 2)]))
                           .alias("flip")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"))
    met = ball.groupBy("variant").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    pairs = met.select(F.array_min("all").alias("a"), F.explode("all").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return pairs.where((F.col("a") != F.col("b")) & close).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``id, fingerprint, component_id`` of every row.

    ``component_id`` is the least id that links lead to; a null id takes part
    in its group but never names it.
    """
    marked = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("least"))
    component = connected_components(links(distinct, max_bits))
    named = distinct.join(component, distinct.fingerprint == component.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the least id, null last.

    Rows are told apart by id and text, so a row that shares its id with a
    dropped one stays. Of rows that repeat both, one stays.
    """
    own = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"))
    rows = near_duplicate_groups(docs.select(own.alias("row"), text_col), "row", text_col)
    rows = rows.groupBy("id", "component_id").count().checkpoint()
    first = F.col("id") == F.col("component_id")
    gone = rows.where(~first | (F.col("count") > 1)).select(F.col("id").alias("_row"))
    repeated = rows.where(first & (F.col("count") > 1)).select(F.col("id").alias("_row"))
    once = docs.join(gone, own == F.col("_row"), "left_anti")
    return once.unionByName(docs.join(repeated, own == F.col("_row"), "left_semi").dropDuplicates([id_col, text_col]))
