"""Document fingerprints that notice reordered text: Order MinHash.

Follows Marçais et al., "Locality-sensitive hashing for the edit distance"
(2019). A text is the set of its runs of ``KMER_CHARS`` characters, each with
its occurrence number, so that repeats count. Each of ``SKETCHES`` random
orders picks the ``TUPLE`` least members; their runs, put back in text order and
hashed together, are one entry of the fingerprint. Two texts share an entry
only if they share the runs and their order.

A text shorter than a run is one run; null and empty texts share a fingerprint
of their own. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from waferlens.llm.words import RunningHash, mix

KMER_CHARS = 12
TUPLE = 2
SKETCHES = 64
_BLOCK = 2048
_LAST = np.uint32(0xFFFFFFFF)
_ORDERS = (mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _numbered(runs: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each run together with how many equal ones precede it."""
    n = len(runs)
    bits = np.uint64(n.bit_length())
    packed = np.sort((runs >> bits << bits) | np.arange(n, dtype=np.uint64))
    at = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    packed >>= bits
    new = np.ones(n, dtype=bool)
    new[1:] = packed[1:] != packed[:-1]
    index = np.arange(n)
    number = np.empty(n, np.uint64)
    number[at] = index - np.maximum.accumulate(np.where(new, index, 0))
    return (mix(runs + number * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)


def order_minhash(text: str | None) -> np.ndarray:
    """The fingerprint of one text: SKETCHES signed 32-bit numbers."""
    codes = np.frombuffer((text or "").encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
    if not len(codes):
        return np.zeros(SKETCHES, np.int32)
    size = min(KMER_CHARS, len(codes))
    at = np.arange(len(codes) - size + 1)
    runs = RunningHash(codes).between(at, at + size)
    members = _numbered(runs)
    every = np.arange(SKETCHES)
    values, places = [], []
    for start in range(0, len(members), _BLOCK):
        ranks = members[start:start + _BLOCK] * _ORDERS[:, None]
        for _ in range(TUPLE):
            least = ranks.argmin(axis=1)
            values.append(ranks[every, least])
            places.append(least + start)
            ranks[every, least] = _LAST
    values, places = np.stack(values, axis=1), np.stack(places, axis=1)
    chosen = np.sort(np.take_along_axis(places, np.argsort(values, axis=1, kind="stable")[:, :TUPLE], axis=1), axis=1)
    entry = np.zeros(SKETCHES, np.uint64)
    for i in range(TUPLE):
        entry = mix(entry + runs[chosen[:, i]])
    return (entry >> np.uint64(32)).astype(np.uint32).view(np.int32)


def with_fingerprint(df: DataFrame, text_col: str = "text", out_col: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text_col`` as ``out_col`` (array<int>), keeping all other columns."""
    place = df.columns.index(text_col)
    names = [c for c in df.columns if c != out_col]

    def add(batches):
        for batch in batches:
            prints = [order_minhash(t.as_py()) for t in batch.column(place)]
            flat = np.concatenate(prints) if prints else np.empty(0, np.int32)
            offsets = pa.array(np.arange(len(prints) + 1, dtype=np.int32) * SKETCHES)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in names] + [pa.ListArray.from_arrays(offsets, pa.array(flat))],
                                             [*names, out_col])

    schema = df.select(*names).schema.add(out_col, ArrayType(IntegerType()))
    return df.mapInArrow(add, schema)


def likeness(a: Column, b: Column) -> Column:
    """The share of entries (0 to 1) in which two fingerprints agree."""
    equal = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.aggregate(equal, F.lit(0), lambda total, x: total + x) / F.size(a)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as one hexadecimal string, eight digits an entry."""
    digits = F.transform(fingerprint, lambda x: F.right(F.concat(F.lit("0000000"), F.hex(x)), F.lit(8)))
    return F.array_join(digits, "")
