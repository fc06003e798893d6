"""Remove long word sequences that occur more than once, over a De Bruijn graph.

The graph's edges are all runs of ``span_words`` consecutive words; its nodes
are the words two such runs share. A text is a path, and an edge walked more
than once is a repeated sequence. Building every edge would shuffle each word
many times over, so the graph is built only where it can hold repeats:

1. ``anchors``: within every edge, the least hash of its short runs of words is
   its anchor. Equal edges have equal anchors, and neighbouring edges mostly
   share theirs, so a fifteenth of all positions stands for all edges.
2. Around anchors that occur more than once, all edges are built and counted.
3. Repeated edges that follow each other in a text without a branch between
   them — as many copies of one as of the next — compact into one path, held by
   its source coordinates. Every word of its paths is removed from a text.

Words end at ASCII blanks and are compared as they are, by 64-bit hash. Null,
empty and short texts have no edge and lose nothing. Equal texts, repeated rows
included, are one path that is walked as often as there are rows; each row loses
its long sequences.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferlens.llm.words import RunningHash, Words, find_sorted, mix, sliding, split_words, text_slices

SPAN_WORDS = 35
ANCHOR_WORDS = 8


def _anchored(words: Words, span: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all edges, their anchors, the positions of anchors, and the hash of the short run at each position."""
    n, width = len(words.hashes), span - anchor + 1
    if n < span:
        return (np.empty(0, np.int64),) * 4
    at = np.arange(n - anchor + 1)
    runs = RunningHash(words.hashes).between(at, at + anchor) >> np.uint64(1)
    least = sliding(runs, width, np.minimum)
    starts = np.arange(n - span + 1)
    whole = words.row[starts] == words.row[starts + span - 1]
    # A run stands as an anchor if it is the least of an edge that lies inside a text.
    inside = np.where(whole, least, np.uint64(0))
    padded = np.concatenate([np.zeros(width - 1, np.uint64), inside, np.zeros(width - 1, np.uint64)])
    return starts[whole], least[whole].view(np.int64), np.flatnonzero(sliding(padded, width, np.maximum) == runs), runs.view(np.int64)


def _source(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows with the hash of their text as ``key``: equal texts share it, and with it their paths."""
    return docs.select(F.xxhash64(F.col(text_col)).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))


def _in_row(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """One number for a value together with its row."""
    return mix(values.view(np.uint64) + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def repeated_paths(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span_words: int = SPAN_WORDS,
                   anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """The compacted paths: ``key, starts, ends`` (word positions, end exclusive) and ``copies`` per distinct text."""
    source = _source(docs, id_col, text_col)

    def anchors(batches):
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                _, _, at, runs = _anchored(words, span_words, anchor_words)
                row = words.row[at]
                # One row for each anchor of a text, however often it stands there.
                _, first, times = np.unique(_in_row(runs[at], row), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(runs[at][first]), part.column("key").take(pa.array(row[first])),
                                                  pa.array(times.astype(np.int32))], ["anchor", "key", "times"])

    def edges(batches):
        last = None
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                starts, least, _, _ = _anchored(words, span_words, anchor_words)
                # The join brings equal texts one after the other. The first one counts for all.
                keys = part.column("key").to_numpy()
                new = np.diff(keys, prepend=keys[:1]) != 0
                new[:1] = keys[0] != last
                last = keys[-1]
                shared, row = part.column("shared"), words.row[starts]
                known = np.sort(_in_row(shared.flatten().to_numpy(), np.repeat(np.arange(len(keys)), np.diff(shared.offsets.to_numpy()))))
                found, _ = find_sorted(_in_row(least, row), known)
                found = found[new[row[found]]]
                starts, row = starts[found], row[found]
                edge = RunningHash(words.hashes).between(starts, starts + span_words)
                # One row for each edge of a text, with all its places: a text may repeat one word throughout.
                own = _in_row(edge, row)
                order = np.argsort(own, kind="stable")
                first = np.flatnonzero(np.concatenate([np.ones(min(1, len(own)), bool), np.diff(own[order]) != 0]))
                places = pa.ListArray.from_arrays(pa.array(np.append(first, len(own)).astype(np.int32)),
                                                  pa.array((starts - words.first[row])[order].astype(np.int32)))
                one = order[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(edge[one].view(np.int64)), part.column("key").take(pa.array(row[one])), places,
                     part.column("texts").take(pa.array(row[one]))], ["edge", "key", "places", "texts"])

    found = source.mapInArrow(anchors, "anchor long, key long, times int")
    shared = found.groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1").select("anchor")
    shared = found.join(shared, "anchor").groupBy("key").agg(F.collect_set("anchor").alias("shared"))
    shared = shared.join(source.groupBy("key").agg(F.count("*").cast("int").alias("texts")), "key")
    # The same columns as in ``_cut``, so that Spark shuffles the texts once for both joins.
    near = source.join(shared, "key").mapInArrow(edges, "edge long, key long, places array<int>, texts int")
    repeated = near.groupBy("edge").agg(F.sum(F.size("places") * F.col("texts").cast("long")).alias("copies")).where("copies > 1")
    # Position and number of copies travel as one number.
    step = F.shiftleft(F.col("at").cast("long"), 32) + F.least("copies", F.lit((1 << 31) - 1))
    steps = near.join(repeated, "edge").withColumn("at", F.explode("places")).groupBy("key").agg(F.array_sort(F.collect_set(step)).alias("steps"))
    return steps.mapInArrow(lambda batches: map(lambda b: _compact(b, span_words), batches),
                            "key long, starts array<int>, ends array<int>, copies array<int>")


def _compact(batch: pa.RecordBatch, span: int) -> pa.RecordBatch:
    """Merge edges that follow each other with equal numbers of copies."""
    steps, key = batch.column("steps"), batch.column("key")
    flat = steps.flatten().to_numpy()
    at, copies = flat >> 32, flat & 0xFFFFFFFF
    offsets = steps.offsets.to_numpy() - (steps.offsets[0].as_py() if len(steps) else 0)
    new = np.ones(len(at) + 1, dtype=bool)
    new[1:-1] = (at[1:] != at[:-1] + 1) | (copies[1:] != copies[:-1])
    new[offsets] = True
    first = np.flatnonzero(new[:-1])
    last = np.flatnonzero(new[1:])
    bounds = pa.array(np.searchsorted(first, offsets).astype(np.int32))
    lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in
             (at[first].astype(np.int32), (at[last] + span).astype(np.int32), copies[first].astype(np.int32))]
    return pa.RecordBatch.from_arrays([key, *lists], ["key", "starts", "ends", "copies"])


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          span_words: int = SPAN_WORDS) -> DataFrame:
    """``id, n_words, n_removed, kept_text`` per row; kept words are joined by one space."""
    return _cut(docs, id_col, text_col, span_words, "kept_text string", lambda kept: kept)


def repeated_span_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         span_words: int = SPAN_WORDS) -> DataFrame:
    """As ``remove_repeated_spans``, with the SHA-256 of the kept text instead of the text."""
    return _cut(docs, id_col, text_col, span_words, "kept_sha256 string", lambda kept: hashlib.sha256(kept).hexdigest())


def _cut(docs: DataFrame, id_col: str, text_col: str, span_words: int, last: str, of) -> DataFrame:
    def cut(batches):
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                starts, ends = part.column("starts"), part.column("ends")
                cover = np.zeros(len(words.hashes) + 1, np.int64)
                shift = np.repeat(words.first[:-1], np.diff(starts.offsets.to_numpy()))
                np.add.at(cover, starts.flatten().to_numpy(zero_copy_only=False) + shift, 1)
                np.add.at(cover, ends.flatten().to_numpy(zero_copy_only=False) + shift, -1)
                keep = np.cumsum(cover[:-1]) == 0
                out, removed = [], []
                for i in range(part.num_rows):
                    own = slice(words.first[i], words.first[i + 1])
                    if keep[own].all():
                        a, b = (words.start[own.start], words.end[own.stop - 1]) if own.stop > own.start else (0, 0)
                        kept = words.data[a:b].tobytes().split()
                    else:
                        data = words.data
                        kept = [data[a:b].tobytes() for a, b in zip(words.start[own][keep[own]], words.end[own][keep[own]])]
                    out.append(of(b" ".join(kept)))
                    removed.append(own.stop - own.start - len(kept))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(words.first)), pa.array(removed, pa.int64()),
                     pa.array(out, pa.binary() if out and isinstance(out[0], bytes) else pa.string()).cast(pa.string())],
                    ["id", "n_words", "n_removed", last.split()[0]])

    source = _source(docs, id_col, text_col)
    none = F.array().cast("array<int>")
    paths = repeated_paths(docs, id_col, text_col, span_words).select("key", "starts", "ends")
    marked = source.join(paths, "key", "left").withColumns(
        {c: F.coalesce(c, none) for c in ("starts", "ends")})
    return marked.mapInArrow(
        cut, f"id {docs.schema[id_col].dataType.simpleString()}, n_words long, n_removed long, {last}")
