"""Find benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of ``WINDOW_WORDS`` consecutive words (a
shorter item is one window). A document holds a window only if it holds every
word of it, so joining on one necessary word is enough: the window's rarest
word, by its count over all documents. Each meeting gives the place where the
window would have to lie; length and position bounds and the window's hash
reject nearly all wrong ones, and the rest are compared word by word.

The benchmark is taken in blocks of a bounded number of words. Each block is
broadcast and met with all documents, so neither side is ever shuffled and a
benchmark of any size fits.

Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count as
a-z. Null and empty texts have no words and no hits; items without words are
ignored; an item with a null id still marks words but is not listed. Repeated
items change nothing, and every document row gives one result row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferlens.llm.words import WORD_CHARACTERS, RunningHash, find_sorted, split_words, text_slices

WINDOW_WORDS = 13
#: Characters of benchmark text that one broadcast block holds at most, but for a single longer item.
BLOCK_CHARACTERS = 8_000_000
_PAIRS_AT_ONCE = 1 << 20


@dataclass
class Windows:
    """The windows of one benchmark block, sorted by their rarest word."""

    words: np.ndarray
    rarest: np.ndarray
    start: np.ndarray
    length: np.ndarray
    offset: np.ndarray
    item: np.ndarray
    hashes: np.ndarray


def _windows(texts: list[str], counts: dict[int, int], size: int) -> Windows:
    found = split_words(pa.array(texts, pa.string()), WORD_CHARACTERS, fold_case=True)
    n_words = np.diff(found.first)
    per_item = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    item = np.repeat(np.arange(len(texts)), per_item)
    start = np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item) + found.first[item]
    length = np.minimum(n_words[item], size)
    rank = np.array([counts.get(int(h), 0) for h in found.hashes], dtype=np.int64)
    offset, least = np.zeros(len(item), np.int64), rank[start] if len(start) else rank[:0]
    for i in range(1, size):
        at = np.minimum(start + i, len(rank) - 1) if len(start) else start
        rarer = (i < length) & (rank[at] < least)
        offset[rarer], least = i, np.where(rarer, rank[at], least)
    rarest = found.hashes[start + offset]
    order = np.argsort(rarest, kind="stable")
    hashes = RunningHash(found.hashes).between(start, start + length)
    return Windows(found.hashes, *(x[order] for x in (rarest, start, length, offset, item, hashes)))


def word_counts(docs: DataFrame, vocabulary: np.ndarray, text_col: str = "text") -> dict[int, int]:
    """How often each hashed word of ``vocabulary`` (sorted) occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for part in text_slices(batch):
                _, place = find_sorted(split_words(part.column(0), WORD_CHARACTERS, fold_case=True).hashes, shared.value)
                total += np.bincount(place, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["word", "n"])

    rows = (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    return {int(vocabulary[r.word]): r.n for r in rows}


def _hits(part: pa.RecordBatch, windows: Windows) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Per text: its number of words, the words inside a window, the items found."""
    words = split_words(part.column("text"), WORD_CHARACTERS, fold_case=True)
    n, rows = len(words.hashes), part.num_rows
    tokens, first = np.unique(windows.rarest, return_index=True)
    repeats = np.diff(np.append(first, len(windows.rarest)))
    at, token = find_sorted(words.hashes, tokens)
    running, row_of = RunningHash(words.hashes), words.row
    cover, found = np.zeros(n + 1, np.int64), []
    step = max(1, _PAIRS_AT_ONCE // max(1, int(repeats.max(initial=1))))
    for i in range(0, len(at), step):
        a, t = at[i:i + step], token[i:i + step]
        many = repeats[t]
        w = np.repeat(first[t] - np.cumsum(many) + many, many) + np.arange(many.sum())
        a = np.repeat(a, many)
        start, row = a - windows.offset[w], row_of[a]
        fits = (start >= words.first[row]) & (start + windows.length[w] <= words.first[row + 1])
        start, row, w = start[fits], row[fits], w[fits]
        same = running.between(start, start + windows.length[w]) == windows.hashes[w]
        start, row, w = start[same], row[same], w[same]
        equal = np.ones(len(w), dtype=bool)
        for j in range(int(windows.length[w].max(initial=0))):
            inside = j < windows.length[w]
            equal[inside] &= (words.hashes[start[inside] + j] == windows.words[windows.start[w[inside]] + j])
        start, row, w = start[equal], row[equal], w[equal]
        np.add.at(cover, start, 1)
        np.add.at(cover, start + windows.length[w], -1)
        found.append(np.unique(np.stack([row, windows.item[w]]), axis=1))
    hit = np.flatnonzero(np.cumsum(cover[:n]) > 0)
    split = np.searchsorted(hit, words.first)
    pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
    ends = np.searchsorted(pairs[0], np.arange(rows + 1))
    return (np.diff(words.first), [hit[split[i]:split[i + 1]] - words.first[i] for i in range(rows)],
            [pairs[1][ends[i]:ends[i + 1]] for i in range(rows)])


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, characters: int):
    """The benchmark's (id, text) rows in blocks of bounded size, one in memory at a time."""
    items = benchmark.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // characters + 1
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).distinct().collect()
        if rows or i == 0:
            yield [r.item_id for r in rows], [r.text for r in rows]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_id_col: str = "item_id", item_text_col: str = "text",
                            window_words: int = WINDOW_WORDS, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """Per document row: ``n_words``, the positions ``hit_words`` inside benchmark windows, and ``items`` found.

    Returns ``id_col, text_key, n_words, hit_words, items``; ``text_key`` is a
    hash of the text that tells rows with a repeated id apart.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("text_key"),
                         F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType
    item_type = benchmark.schema[item_id_col].dataType
    result = None
    for ids, texts in _blocks(benchmark, item_id_col, item_text_col, block_characters):
        vocabulary = np.unique(split_words(pa.array(texts, pa.string()), WORD_CHARACTERS, fold_case=True).hashes)
        block = spark.sparkContext.broadcast(
            (_windows(texts, word_counts(source, vocabulary), window_words), pa.array(ids, _arrow_type(item_type))))

        def match(batches, block=block):
            windows, names = block.value
            for batch in batches:
                for part in text_slices(batch):
                    n_words, hits, items = _hits(part, windows)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id"), part.column("text_key"), pa.array(n_words.astype(np.int64)),
                         _lists([h.astype(np.int32) for h in hits]), _lists(items, names)],
                        ["id", "text_key", "n_words", "hit_words", "items"])

        found = source.mapInArrow(match, f"id {id_type.simpleString()}, text_key long, n_words long, "
                                         f"hit_words array<int>, items array<{item_type.simpleString()}>")
        result = found if result is None else _merge(result, found)
    return result.withColumnRenamed("id", id_col).withColumn(
        "items", F.array_distinct(F.filter("items", lambda x: x.isNotNull())))


def _arrow_type(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(kind)


def _lists(values: list[np.ndarray], names: pa.Array | None = None) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values) if values else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(offsets, pa.array(flat) if names is None else names.take(pa.array(flat)))


def _merge(result: DataFrame, found: DataFrame) -> DataFrame:
    """Add one more block's hits. Only documents with hits in it are shuffled to their rows."""
    more = (found.where(F.size("items") > 0).dropDuplicates(["id", "text_key"])
            .select(F.col("id").alias("_id"), F.col("text_key").alias("_key"),
                    F.col("hit_words").alias("_hits"), F.col("items").alias("_items")))
    joined = result.join(more, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    return joined.select("id", "text_key", "n_words",
                         F.coalesce(F.array_union("hit_words", "_hits"), "hit_words").alias("hit_words"),
                         F.coalesce(F.array_union("items", "_items"), "items").alias("items"))


def is_contaminated(n_hit, n_words):
    """A document is contaminated if benchmark windows cover at least a twentieth of its words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
