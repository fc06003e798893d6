"""SentencePiece-style encoding and decoding: the most likely split of a text into pieces.

Pieces and their log scores come from a model file. They are laid out in a
double-array trie, and Viterbi's algorithm picks the split with the highest
total score. Characters without a piece fall back to one piece per byte.

A whole batch is split together. No piece runs on from a word into the blank
after it, so texts are cut there and each distinct stretch is split once. All
places are matched against the trie at the same time, and the best scores move
through all stretches in step.

Texts are kept exactly: decoding an encoded text returns it. Null encodes to no
pieces, like an empty text.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructType

from waferlens.llm.words import RunningHash, text_slices, utf8

#: The sign that stands for a blank in a model's pieces.
BLANK_MARK = "▁"
#: How far below the lowest score a character without a piece is rated.
UNKNOWN_PENALTY = 10.0
#: Bytes (or ids) that are encoded (or decoded) together, about. Each takes some 200 bytes of memory.
PLACES_AT_ONCE = 1 << 18
_BLANK = 0x20


def default_model() -> str:
    """The model file that TOKENIZER_DIR provides."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass
class Pieces:
    """A vocabulary: the bytes of every piece, and its trie.

    Node ``n`` has a child over byte ``b`` at ``base[n] + b`` if ``owner`` there
    is ``n``; ``piece`` holds the id that ends at a node, or -1.
    """

    data: np.ndarray
    offsets: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    owner: np.ndarray
    piece: np.ndarray


def build_pieces(pieces: list[bytes], scores: list[float], byte_ids: list[int], usable: list[bool]) -> Pieces:
    """``pieces`` as decoded, blanks included; only ``usable`` ones are matched in texts."""
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for i, (piece, use) in enumerate(zip(pieces, usable, strict=True)):
        if not use or not piece:
            continue
        if any(a != _BLANK and b == _BLANK for a, b in zip(piece, piece[1:])):
            raise ValueError(f"piece {i} runs over a word's end, so texts can't be cut there")
        node = 0
        for b in piece:
            if b not in children[node]:
                children[node][b] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][b]
        ends[node] = i
    # Nodes with several children take the next place where all fit; the gaps they leave go to single children.
    parent_place, taken, gap, fit = {0: 0}, bytearray(257), 1, 0
    taken[0] = 1
    cells = [(0, -1, -1)]
    base_of = {}
    todo = [0]
    for node in todo:
        own = children[node]
        if not own:
            continue
        if len(own) == 1:
            (b,) = own
            gap = max(gap, b)
            while taken[gap]:
                gap = taken.find(0, gap)
            at = gap - b
        else:
            while any(taken[fit + b] for b in own):
                fit += 1
                if fit + 257 > len(taken):
                    taken.extend(bytes(len(taken)))
            at = fit
        base_of[parent_place[node]] = at
        for b, child in own.items():
            taken[at + b] = 1
            parent_place[child] = at + b
            cells.append((at + b, parent_place[node], ends[child]))
            todo.append(child)
        if gap + 257 > len(taken):
            taken.extend(bytes(len(taken)))
    size = max(c[0] for c in cells) + 257
    base, owner, piece_at = np.zeros(size, np.int64), np.full(size, -1, np.int64), np.full(size, -1, np.int64)
    place, above, piece = np.array(cells).T
    owner[place], piece_at[place] = above, piece
    base[list(base_of)] = list(base_of.values())
    lengths = np.array([len(p) for p in pieces])
    return Pieces(np.frombuffer(b"".join(pieces), np.uint8), np.concatenate([[0], np.cumsum(lengths)]), np.array(scores),
                  np.array(byte_ids), base, owner, piece_at)


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model that has a piece for every byte."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    is_byte = [model.is_byte(i) for i in range(len(names))]
    special = [model.is_control(i) or model.is_unknown(i) or b for i, b in enumerate(is_byte)]
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    value = {i: bytes([b]) for b, i in enumerate(byte_ids)}
    pieces = [value[i] if is_byte[i] else b"" if special[i] else n.replace(BLANK_MARK, " ").encode() for i, n in enumerate(names)]
    return build_pieces(pieces, [model.get_score(i) for i in range(len(names))], byte_ids, [not s for s in special])


def _matches(data: np.ndarray, ends: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pieces found in ``data``: start, length and id, sorted by start. ``ends`` bounds each place's stretch."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    at, node, found = starts, np.zeros(len(starts), np.int64), []
    char = np.ones(len(data), np.int64)
    char[data >= 0xC0], char[data >= 0xE0], char[data >= 0xF0] = 2, 3, 4
    single = np.zeros(len(data), dtype=bool)
    depth = 0
    while len(at):
        inside = at + depth < ends[at]
        at, node = at[inside], node[inside]
        child = pieces.base[node] + data[at + depth]
        known = pieces.owner[child] == node
        at, node, depth = at[known], child[known], depth + 1
        whole = pieces.piece[node] >= 0
        found.append((at[whole], np.full(whole.sum(), depth), pieces.piece[node[whole]]))
        single[at[whole][char[at[whole]] == depth]] = True
    alone = starts[~single[starts]]
    found.append((alone, char[alone], np.full(len(alone), -1)))
    start, length, piece = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(start, kind="stable")
    return start[order], length[order], piece[order]


def _split(data: np.ndarray, offsets: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The best pieces of each stretch of ``data``: ids, and how many each stretch has."""
    sizes = np.diff(offsets)
    own = np.repeat(np.arange(len(sizes)), sizes)
    start, length, piece = _matches(data, offsets[1:][own], pieces)
    score = np.where(piece >= 0, pieces.scores[piece], pieces.scores.min() - UNKNOWN_PENALTY)
    # A place's best score stands one further than its byte, so that stretches don't share places.
    place, end = start + own[start], start + own[start] + length
    best, came = np.full(len(data) + len(sizes), -np.inf), np.zeros(len(data) + len(sizes), np.int64)
    best[offsets[:-1] + np.arange(len(sizes))] = 0.0
    step = start - offsets[:-1][own[start]]
    order = np.argsort(step, kind="stable")
    bounds = np.flatnonzero(np.diff(step[order], prepend=-1, append=-2))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        m = order[a:b]
        total = best[place[m]] + score[m]
        better = total > best[end[m]]
        m = m[better]
        best[end[m]], came[end[m]] = total[better], m
    chosen, at = [], (offsets[1:] + np.arange(len(sizes)))[sizes > 0]
    first = (offsets[:-1] + np.arange(len(sizes)))[sizes > 0]
    while len(at):
        m = came[at]
        chosen.append(m)
        at = place[m]
        more = at > first
        at, first = at[more], first[more]
    chosen = np.sort(np.concatenate(chosen)) if chosen else np.empty(0, np.int64)
    # A character without a piece becomes its bytes.
    many = np.where(piece[chosen] >= 0, 1, length[chosen])
    ids = np.repeat(piece[chosen], many)
    inner = np.arange(len(ids)) - np.repeat(np.cumsum(many) - many, many)
    bare = ids < 0
    ids[bare] = pieces.byte_ids[data[(np.repeat(start[chosen], many) + inner)[bare]]]
    return ids, np.bincount(own[start[chosen]], weights=many, minlength=len(sizes)).astype(np.int64)


def _gather(first: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Indexes first[0], first[0] + 1, ... (many[0] of them), first[1], ..."""
    return np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())


def encode(texts: pa.Array, pieces: Pieces) -> pa.ListArray:
    """The piece ids of every text. As in SentencePiece, a text that isn't empty starts with a blank of its own."""
    data, offsets = utf8(texts)
    sizes = np.diff(offsets)
    full = np.flatnonzero(sizes)
    data = np.insert(data, offsets[full], _BLANK)
    offsets = np.concatenate([[0], np.cumsum(sizes + (sizes > 0))])
    blank = data == _BLANK
    cut = blank.copy()
    cut[1:] &= ~blank[:-1]
    cut[offsets[:-1][full]] = True
    at = np.flatnonzero(cut)
    ends = np.append(at[1:], len(data))[:len(at)]
    _, first, which = np.unique(RunningHash(data.astype(np.uint64) + np.uint64(1)).between(at, ends), return_index=True, return_inverse=True)
    lengths = (ends - at)[first]
    ids, many = _split(data[_gather(at[first], lengths)], np.concatenate([[0], np.cumsum(lengths)]), pieces)
    out = ids[_gather((np.cumsum(many) - many)[which], many[which])]
    counts = np.concatenate([[0], np.cumsum(many[which])])
    return pa.ListArray.from_arrays(pa.array(counts[np.searchsorted(at, offsets)].astype(np.int32)), pa.array(out.astype(np.int32)))


def decode(ids: pa.ListArray, pieces: Pieces) -> pa.Array:
    """The texts of piece ids; bytes that are not UTF-8 together become replacement characters."""
    ids = ids.fill_null([]) if ids.null_count else ids
    flat = ids.flatten().to_numpy(zero_copy_only=False)
    many = np.diff(pieces.offsets)[flat]
    data = pieces.data[_gather(pieces.offsets[flat], many)]
    offsets = ids.offsets.to_numpy()
    offsets = np.concatenate([[0], np.cumsum(many)])[offsets - offsets[0]]
    # The blank that encoding put first goes again.
    full = np.flatnonzero(np.diff(offsets))
    lead = offsets[:-1][full]
    lead = lead[data[lead] == _BLANK]
    data = np.delete(data, lead)
    offsets = offsets - np.searchsorted(lead, offsets)
    binary = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
    try:
        return binary.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([b.as_py().decode(errors="replace") for b in binary], pa.string())


def encode_and_compare(texts: pa.Array, pieces: Pieces) -> pa.StructArray:
    """The piece ids of every text, and whether they decode to it; null counts as empty."""
    ids = encode(texts, pieces)
    return pa.StructArray.from_arrays([ids, pc.equal(decode(ids, pieces), texts.fill_null(""))], ["piece_ids", "round_trip"])


def _id_slices(batch: pa.RecordBatch, column: int):
    """Cut a batch so that each part holds about PLACES_AT_ONCE ids; no list is cut."""
    offsets, at = batch.column(column).offsets.to_numpy(), 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PLACES_AT_ONCE, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def _with_column(df: DataFrame, pieces: Pieces, in_col: str, out_col: str, of, kind, slices) -> DataFrame:
    place, names = df.columns.index(in_col), [c for c in df.columns if c != out_col]
    shared = df.sparkSession.sparkContext.broadcast(pieces)

    def add(batches):
        for batch in batches:
            for part in slices(batch, place):
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), of(part.column(place), shared.value)], [*names, out_col])

    return df.mapInArrow(add, df.select(*names).schema.add(out_col, kind))


def with_piece_ids(df: DataFrame, pieces: Pieces, text_col: str = "text", out_col: str = "piece_ids") -> DataFrame:
    """Add the piece ids of ``text_col`` as ``out_col`` (array<int>), keeping all other columns."""
    return _with_column(df, pieces, text_col, out_col, encode, ArrayType(IntegerType()),
                        lambda batch, column: text_slices(batch, column, PLACES_AT_ONCE))


def with_decoded_text(df: DataFrame, pieces: Pieces, ids_col: str = "piece_ids", out_col: str = "decoded") -> DataFrame:
    """Add the text that ``ids_col`` stands for as ``out_col``, keeping all other columns."""
    return _with_column(df, pieces, ids_col, out_col, decode, StringType(), _id_slices)


def with_compared_piece_ids(df: DataFrame, pieces: Pieces, text_col: str = "text", out_col: str = "encoded") -> DataFrame:
    """Add ``out_col``, a struct of ``piece_ids`` and ``round_trip``: whether they decode to ``text_col``.

    Texts are encoded and decoded in one pass, so that each task needs a single Python worker.
    """
    kind = StructType().add("piece_ids", ArrayType(IntegerType())).add("round_trip", BooleanType())
    return _with_column(df, pieces, text_col, out_col, encode_and_compare, kind,
                        lambda batch, column: text_slices(batch, column, PLACES_AT_ONCE))
