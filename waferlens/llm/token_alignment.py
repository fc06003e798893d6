"""Which tokens of two tokenizers stand for the same stretch of text, and how often they do.

Both token sequences of a text are compared by the byte offsets where tokens
end. Offsets where both end cut the text into groups. Mostly one token faces
one token, at a constant shift between their places. Such stretches are skipped
by exponential probing: ever longer slices of both offset lists are compared at
the current shift, until they differ. An irregular group is resolved token by
token, and leaves a new shift.

``link_report`` also counts, for each pair of token ids, the documents in which
they share a group. Documents are taken in chunks; each chunk keeps its distinct
pairs in a dictionary, so that only dictionaries are joined with the counts of
the whole corpus, not every document's tokens.

Texts are encoded without special tokens; their strings are plain text. The
first tokenizer gets each text behind a blank, which the second one adds by
itself. A text that is null or empty, or whose tokens of either kind do not
spell the blank and the text, has no tokens. Every row gives one result row,
whatever its id.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers import Tokenizer

from waferlens.llm.words import text_slices, utf8
from waferlens.sources.tables import materialize, new_workspace

#: Bytes of text that share one dictionary of pairs, about. A longer text has its own.
CHUNK_BYTES = 1 << 23
#: From so many links on, a group's pairs are counted by distinct ids.
LARGE_GROUP = 1 << 12
#: How byte-level BPE vocabularies split a text before merging, and the blanks that the fast encoder can't take at once.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANK = re.compile(r"\s{1000}")
BLANK_MARK = "▁"


def default_files() -> tuple[str, str]:
    """The two vocabularies that TOKENIZER_DIR provides: byte-level BPE and SentencePiece."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@dataclass(frozen=True)
class Encoder:
    """Gives the token ids of a text; ``spelled`` holds each token's bytes."""

    encode: Callable[[str], list[int]]
    spelled: list[bytes]
    lengths: np.ndarray


@cache
def byte_level_encoder(path: str) -> Encoder:
    """A byte-level BPE vocabulary in JSON. Its ids must follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # Printable bytes stand for themselves, all others for characters from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    spelled = [b""] * (max(model["vocab"].values()) + 1)
    for token, i in model["vocab"].items():
        spelled[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("token ids must follow the order of merges")
    ranks = {spelled[i]: i for i in [*(i for i, s in enumerate(spelled) if len(s) == 1), *merged]}
    fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    slow = Tokenizer.from_file(path)
    slow.encode_special_tokens = True

    def encode(text: str) -> list[int]:
        text = " " + text
        return slow.encode(text, add_special_tokens=False).ids if LONG_BLANK.search(text) else fast.encode_ordinary(text)

    return Encoder(encode, spelled, np.array([len(s) for s in spelled]))


@cache
def piece_encoder(path: str) -> Encoder:
    """A SentencePiece model with byte fallback."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    spelled = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace(BLANK_MARK, " ").encode()
               for i in range(model.get_piece_size())]
    return Encoder(lambda text: model.encode(text, num_threads=1), spelled, np.array([len(s) for s in spelled]))


@dataclass(frozen=True)
class Alignment:
    """Token ids of both kinds, and behind which token of each kind every group ends."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray

    @property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        return np.diff(self.a_ends, prepend=0), np.diff(self.b_ends, prepend=0)


def common_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each kind end up to each offset where both end.

    ``a`` and ``b`` are rising offsets with the same last one.
    """
    runs, i, j, n = [], 0, 0, len(a)
    while i < n:
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        # A group ends behind these two tokens. From here on, one token faces one as long as offsets agree at this shift.
        i, j = i + 1, j + 1
        from_i, from_j, step = i, j, 1
        while step:
            if i + step <= n and a[i:i + step] == b[j:j + step]:
                i, j, step = i + step, j + step, step * 2
            else:
                step //= 2
                # What lies beyond the last slice that agreed is at most one step; halve it down to the first difference.
                while step:
                    if i + step <= n and a[i:i + step] == b[j:j + step]:
                        i, j = i + step, j + step
                    step //= 2
        runs.append((from_i, from_j, i - from_i + 1))
    first_a, first_b, length = np.array(runs, dtype=np.int64).reshape(-1, 3).T
    place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    return np.repeat(first_a, length) + place, np.repeat(first_b, length) + place


def align(text: str | None, first: Encoder, second: Encoder) -> Alignment:
    """Encode one text both ways and find the groups."""
    if text:
        a, b = first.encode(text), second.encode(text)
        whole = b" " + text.encode()
        if all(b"".join(map(e.spelled.__getitem__, ids)) == whole for e, ids in ((first, a), (second, b))):
            a, b = np.array(a), np.array(b)
            return Alignment(a, b, *common_ends(first.lengths[a].cumsum().tolist(), second.lengths[b].cumsum().tolist()))
    none = np.empty(0, np.int64)
    return Alignment(none, none, none, none)


def linked_pairs(found: Alignment) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of token ids that share a group, as ``a << 32 | b``, and how many links each has."""
    n_a, n_b = found.sizes
    large = n_a * n_b >= LARGE_GROUP
    size = np.where(large, 0, n_a * n_b)
    group = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(group)) - np.repeat(np.cumsum(size) - size, size)
    pairs = found.a[(found.a_ends - n_a)[group] + place // n_b[group]] << 32 | found.b[(found.b_ends - n_b)[group] + place % n_b[group]]
    pairs, times = np.unique(pairs, return_counts=True)
    if large.any():
        parts = [(pairs, times)]
        for g in np.flatnonzero(large):
            a, of_a = np.unique(found.a[found.a_ends[g] - n_a[g]:found.a_ends[g]], return_counts=True)
            b, of_b = np.unique(found.b[found.b_ends[g] - n_b[g]:found.b_ends[g]], return_counts=True)
            parts.append(((a[:, None] << 32 | b).ravel(), np.outer(of_a, of_b).ravel()))
        pairs, where = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
        times = np.bincount(where, np.concatenate([t for _, t in parts])).astype(np.int64)
    return pairs, times


def with_aligned_tokens(docs: DataFrame, text_col: str = "text", files: tuple[str, str] | None = None) -> DataFrame:
    """``docs`` with ``a_ids, b_ids`` and, for each group, how many tokens of either kind end with it: ``a_ends, b_ends``."""
    first, second = files or default_files()
    names = ["a_ids", "b_ids", "a_ends", "b_ends"]
    docs = docs.drop(*names)

    def aligned(batches):
        for batch in (part for whole in batches for part in text_slices(whole, text_col)):
            found = [align(t.as_py(), byte_level_encoder(first), piece_encoder(second)) for t in batch.column(text_col)]
            for name, part in zip(names, ("a", "b", "a_ends", "b_ends")):
                batch = batch.append_column(name, pa.array([getattr(x, part).astype(np.int32) for x in found], pa.list_(pa.int32())))
            yield batch

    return docs.mapInArrow(aligned, StructType([*docs.schema.fields, *[StructField(name, ArrayType(IntegerType())) for name in names]]))


_CHUNKS = ("chunk long, id {id}, n_a long, n_b long, n_groups long, n_links long, note string, places array<int>, times array<int>, "
           "pairs array<long>, n_docs array<int>")


def _in_chunks(batches, files: tuple[str, str], describe: Callable[[Alignment], str] | None) -> Iterator[pa.RecordBatch]:
    """One row per document, whose pairs are places in a dictionary, and one row with the dictionary of each chunk."""
    first, second = byte_level_encoder(files[0]), piece_encoder(files[1])
    number = TaskContext.get().partitionId() << 32
    ids, rows, links, held = [], [], [], 0
    none = pa.array([None], pa.list_(pa.int32()))

    def close():
        pairs, places = np.unique(np.concatenate([p for p, _ in links]), return_inverse=True)
        cuts = np.cumsum([0, *(len(p) for p, _ in links)]).astype(np.int32)
        lists = lambda values: pa.ListArray.from_arrays(pa.array(cuts), pa.array(values.astype(np.int32)))
        n, counts = len(rows), [pa.array(x, pa.int64()) for x in zip(*(r[:4] for r in rows))]
        yield pa.RecordBatch.from_arrays([pa.array(np.full(n, number)), pa.concat_arrays(ids), *counts, pa.array([r[4] for r in rows], pa.string()),
                                          lists(places), lists(np.concatenate([t for _, t in links])),
                                          pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.int32()))], names)
        yield pa.RecordBatch.from_arrays([pa.array([number]), pa.nulls(1, ids[0].type), *[pa.nulls(1, pa.int64())] * 4, pa.nulls(1, pa.string()), none, none,
                                          pa.array([pairs], pa.list_(pa.int64())), pa.array([np.bincount(places, minlength=len(pairs)).astype(np.int32)],
                                                                                            pa.list_(pa.int32()))], names)

    names = [field.split()[0] for field in _CHUNKS.split(", ")]
    for batch in (part for whole in batches for part in text_slices(whole)):
        ids.append(batch.column("id"))
        for text in batch.column("text"):
            found = align(text.as_py(), first, second)
            n_a, n_b = found.sizes
            rows.append((len(found.a), len(found.b), len(n_a), int((n_a * n_b).sum()), describe(found) if describe else None))
            links.append(linked_pairs(found))
        held += int(utf8(batch.column("text"))[1][-1])
        if held >= CHUNK_BYTES:
            yield from close()
            number, ids, rows, links, held = number + 1, [], [], [], 0
    if ids:
        yield from close()


def _totals(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Sums over each document's links of their pairs' counts."""
    place = counts.column("place").to_numpy()
    total, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    total[place], best[place] = counts.column("total").to_numpy(), counts.column("is_best").to_numpy()
    at, times = docs.column("places").combine_chunks(), docs.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
    cuts = np.concatenate([[0], np.cumsum(at.value_lengths().to_numpy())])
    at = at.flatten().to_numpy()
    over = lambda x: np.diff(np.concatenate([[0], np.cumsum(x[at] * times)])[cuts])
    return docs.drop_columns(["chunk", "places", "times"]).append_column("n_best", pa.array(over(best))).append_column("count_sum", pa.array(over(total)))


def link_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", files: tuple[str, str] | None = None,
                describe: Callable[[Alignment], str] | None = None) -> DataFrame:
    """How the two tokenizers' tokens are linked in each document.

    Links are all pairs of a token of either kind that share a group. Returns
    ``id, n_a, n_b, n_groups, n_links``; ``note``, which is what ``describe``
    says of the text's groups; ``count_sum``, the documents that hold a link's
    pair of ids linked, summed over all links; and ``n_best``, the links whose
    pair is in as many documents as any pair of their first id.
    """
    files = files or default_files()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = _CHUNKS.format(id=docs.schema[id_col].dataType.simpleString())
    stored = materialize(source.mapInArrow(lambda batches: _in_chunks(batches, files, describe), schema), f"{new_workspace(docs.sparkSession, 'links')}/chunks")
    entries = stored.where("pairs IS NOT NULL").select(F.col("chunk").alias("of_chunk"), F.posexplode(F.arrays_zip("pairs", "n_docs")).alias("place", "x")).select(
        "of_chunk", "place", F.col("x.pairs").alias("pair"), F.col("x.n_docs").alias("n"))
    totals = entries.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("a", F.shiftright("pair", 32))
    most = totals.groupBy("a").agg(F.max("total").alias("most"))
    totals = totals.join(most, "a").select("pair", "total", (F.col("total") == F.col("most")).alias("is_best"))
    counts = entries.drop("n").join(totals, "pair").select("of_chunk", "place", "total", F.col("is_best").cast("int").alias("is_best"))
    told = stored.where("places IS NOT NULL").drop("pairs", "n_docs")
    columns = ["id", "n_a", "n_b", "n_groups", "n_links", "note"]
    out = [f"{c} {told.schema[c].dataType.simpleString()}" for c in columns]
    return told.groupBy("chunk").cogroup(counts.groupBy("of_chunk")).applyInArrow(_totals, ", ".join([*out, "n_best long", "count_sum long"]))
