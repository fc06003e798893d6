"""Label the language of every word, and so of a text, with a linear-chain conditional random field.

A word's evidence comes from its letter n-grams (those at a word's edges hold the
edge, and so are its affixes) and from lexicons of each language's frequent
words. Learned transitions weigh how likely the language changes from word to
word. Forward-backward gives each word its chance of every language. Neighbouring
words of one likeliest language form a span; a text gets the language with the
largest sum over its words.

The field is fitted on at most ``TRAINING_ROWS`` labelled texts per language.
Their words are also spliced into code-switched sequences, so that transitions
are learned from real changes. Texts are scored whole. A text that is null or has no letter gets
``UNDETERMINED`` and score 0, as does every text if there is nothing to learn from.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from waferlens.llm.words import RunningHash, find_sorted, mix, text_slices

UNDETERMINED = "und"
#: Labelled texts per language that a model is fitted on, at most, and words used of them in all, about.
TRAINING_ROWS = 400
TRAINING_WORDS = 60_000
BUCKETS = 64
FEATURES = 1 << 16
LEXICON_WORDS = 1000
NGRAMS = (1, 2, 3)
SEQUENCE = 40


@dataclass
class LanguageModel:
    languages: list[str]
    ngrams: np.ndarray
    lexicon: np.ndarray
    entries: np.ndarray
    membership: np.ndarray
    transitions: np.ndarray


@dataclass
class Letters:
    """The words (runs of letters) of a batch: hashed n-grams, the word each belongs to, and whole-word hashes.

    Those of text ``i`` are ``first[i]`` up to ``first[i + 1]``. ``start`` and
    ``end`` are places in all texts, one after the other with a character between them.
    """

    ngrams: np.ndarray
    owner: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray | None = None
    end: np.ndarray | None = None


@cache
def _lower_letters() -> np.ndarray:
    """For every code point the lower-case letter it stands for, or 0 if it is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for i in range(sys.maxunicode + 1):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def split_letters(texts: pa.Array) -> Letters:
    """Split texts into words. An n-gram holds letters of one word only, with 0 for its edges."""
    values = [t or "" for t in texts.to_pylist()]
    # A line feed after each text keeps its last word apart from the next text.
    codes = _lower_letters()[np.frombuffer("\n".join([*values, ""]).encode("utf-32-le", "surrogatepass"), "<u4")]
    ends = np.cumsum([len(v) + 1 for v in values]) if values else np.empty(0, np.int64)
    inside = codes > 0
    before = np.concatenate([[False], inside[:-1]])
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(~inside & before)
    at = np.flatnonzero(inside | before)
    owner = np.searchsorted(start, at, side="right") - 1
    grams, back = [], codes[at].astype(np.uint64)
    for size in range(1, max(NGRAMS) + 1):
        if size > 1:
            from_here = at - (size - 1)
            near = np.where(from_here >= start[owner], codes[np.maximum(from_here, 0)], 0).astype(np.uint64)
            back = back | near << np.uint64(21 * (size - 1))
        if size in NGRAMS:
            grams.append((mix(back + np.uint64(size)) >> np.uint64(48)).astype(np.int64))
    hashes = RunningHash(codes.astype(np.uint64)).between(start, end)
    return Letters(np.stack(grams, axis=1), owner, hashes, np.concatenate([[0], np.searchsorted(start, ends)]), start, end)


def _evidence(model: LanguageModel, letters: Letters) -> np.ndarray:
    """Each word's score for every language."""
    n = len(letters.hashes)
    if not n:
        return np.zeros((0, len(model.languages)))
    per_place = model.ngrams[letters.ngrams[:, 0]]
    for i in range(1, letters.ngrams.shape[1]):
        per_place += model.ngrams[letters.ngrams[:, i]]
    out = np.add.reduceat(per_place, np.searchsorted(letters.owner, np.arange(n)), axis=0)
    word, entry = find_sorted(letters.hashes, model.entries)
    out[word] += model.membership[entry] @ model.lexicon
    return out


@dataclass
class Chain:
    """Sequences after forward-backward. All rows are in proportion only.

    ``weight`` is each word's own evidence, ``forward`` what it and all words
    before it say, ``backward`` what all words after it say.
    """

    weight: np.ndarray
    change: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    def words(self) -> np.ndarray:
        """Each word's chance of every language."""
        both = self.forward * self.backward
        return both / both.sum(axis=1, keepdims=True)

    def pairs(self, at: np.ndarray) -> np.ndarray:
        """For the words ``at`` and those after them: the chance of every pair of languages."""
        both = self.forward[at][:, :, None] * self.change * (self.weight[at + 1] * self.backward[at + 1])[:, None, :]
        return both / both.sum(axis=(1, 2), keepdims=True)


def forward_backward(evidence: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> Chain:
    """Run over sequences of any lengths; those of sequence ``i`` are ``first[i]`` up to ``first[i + 1]``.

    All sequences advance together, longest first, so that the running ones always lead.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    weight = np.exp(evidence - evidence.max(axis=1, keepdims=True)) + 1e-30
    change = np.exp(transitions - transitions.max())
    steps = int(length.max(initial=0))
    running = np.searchsorted(-length, -np.arange(steps), side="left")
    forward, backward = np.empty_like(weight), np.ones_like(weight)
    state = None
    for t in range(steps):
        at = begin[:running[t]] + t
        state = weight[at] if state is None else (state[:running[t]] @ change) * weight[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    state = np.ones((0, weight.shape[1]))
    for t in range(steps - 1, -1, -1):
        at = begin[:running[t]] + t
        after = np.ones((len(at), weight.shape[1]))
        after[:len(state)] = state
        backward[at] = after
        state = (after * weight[at]) @ change.T
        state /= state.sum(axis=1, keepdims=True)
    return Chain(weight, change, forward, backward)


def word_chances(model: LanguageModel, letters: Letters) -> np.ndarray:
    """Each word's chance of every language."""
    return forward_backward(_evidence(model, letters), letters.first, model.transitions).words()


def language_spans(model: LanguageModel, texts: pa.Array) -> pa.ListArray:
    """Each text's stretches of words in one language: first and last character (exclusive), language, and mean chance."""
    letters = split_letters(texts)
    n = len(letters.hashes) if model.languages else 0
    chances = word_chances(model, letters) if n else np.ones((0, 1))
    best = chances.argmax(axis=1)
    new = np.diff(best, prepend=-1) != 0
    new[letters.first[:-1][letters.first[:-1] < n]] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], n)[:len(first)] - 1
    chance = np.add.reduceat(chances.max(axis=1), first) / (last - first + 1) if n else np.empty(0)
    bounds = np.searchsorted(first, np.minimum(letters.first, n))
    before = np.repeat(np.cumsum([0, *(len(t or "") + 1 for t in texts.to_pylist())])[:-1], np.diff(bounds))
    spans = pa.StructArray.from_arrays(
        [pa.array((letters.start[first] - before).astype(np.int32)), pa.array((letters.end[last] - before).astype(np.int32)),
         pa.array([model.languages[i] for i in best[first]], pa.string()), pa.array(chance)], ["start", "end", "language", "chance"])
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), spans)


def predict(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """The language of each text and its share of the text's words."""
    letters = split_letters(texts)
    many = np.diff(letters.first)
    names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    if not model.languages or not many.any():
        return names, scores
    chances = word_chances(model, letters)
    full = np.flatnonzero(many)
    share = np.add.reduceat(chances, letters.first[full], axis=0) / many[full, None]
    best = share.argmax(axis=1)
    scores[full] = np.clip(share[np.arange(len(full)), best], 0, 1)
    for i, b in zip(full, best, strict=True):
        names[i] = model.languages[b]
    return names, scores


def fit(texts: list[str], labels: list[str], epochs: int = 6, rate: float = 0.05) -> LanguageModel:
    """Fit by stochastic gradient ascent (Adagrad) on the likelihood of code-switched sequences."""
    languages = sorted(set(labels))
    n = len(languages)
    letters = split_letters(pa.array(texts, pa.string()))
    label = np.repeat([languages.index(x) for x in labels], np.diff(letters.first)).astype(np.int64)
    entries, which = np.unique(letters.hashes, return_inverse=True)
    uses = np.stack([np.bincount(which[label == i], minlength=len(entries)) for i in range(n)], axis=1) if n else np.zeros((0, 0))
    member = np.zeros(uses.shape)
    for i in range(n):
        frequent = np.argsort(-uses[:, i], kind="stable")[:LEXICON_WORDS]
        member[frequent[uses[frequent, i] > 1], i] = 1.0
    listed = member.any(axis=1) if n else np.zeros(0, bool)
    model = LanguageModel(languages, np.zeros((FEATURES, n)), np.zeros((n, n)), entries[listed], member[listed], np.zeros((n, n)))
    if n < 2 or len(label) < SEQUENCE:
        return model
    rng = np.random.default_rng(0)
    # Stretches of 5 to 20 words from random places follow each other: languages change between them.
    taken, starts = [], np.searchsorted(letters.owner, np.arange(len(letters.hashes) + 1))
    places = [np.flatnonzero(label == i) for i in range(n) if (label == i).any()]
    while 12 * len(taken) < min(TRAINING_WORDS, 4 * len(label)):
        at = int(rng.choice(places[rng.integers(len(places))]))
        taken.append(np.arange(at, min(at + int(rng.integers(5, 21)), len(label))))
    words = np.concatenate(taken)
    words = words[:len(words) // SEQUENCE * SEQUENCE].reshape(-1, SEQUENCE)
    squares = [np.full(x.shape, 1e-2) for x in (model.ngrams, model.lexicon, model.transitions)]
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(words)), max(1, len(words) // 32)):
            w = words[rows].ravel()
            many = starts[w + 1] - starts[w]
            grams = letters.ngrams[np.repeat(starts[w] - np.cumsum(many) + many, many) + np.arange(many.sum())]
            part = Letters(grams, np.repeat(np.arange(len(w)), many), letters.hashes[w], np.arange(len(rows) + 1) * SEQUENCE)
            chain = forward_backward(_evidence(model, part), part.first, model.transitions)
            error = np.eye(n)[label[w]] - chain.words()
            expected = chain.pairs(np.delete(np.arange(len(w)), part.first[1:] - 1)).sum(axis=0)
            truth = label[w].reshape(-1, SEQUENCE)
            seen = np.zeros((n, n))
            np.add.at(seen, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1.0)
            used, place = np.unique(grams, return_inverse=True)
            spread = np.repeat(error[part.owner], grams.shape[1], axis=0)
            step = np.stack([np.bincount(place.ravel(), weights=spread[:, i], minlength=len(used)) for i in range(n)], axis=1)
            word, entry = find_sorted(part.hashes, model.entries)
            changes = ((model.ngrams, squares[0], used, step), (model.lexicon, squares[1], slice(None), model.membership[entry].T @ error[word]),
                       (model.transitions, squares[2], slice(None), seen - expected))
            for weights, square, at, change in changes:
                square[at] += change ** 2
                weights[at] += rate * change / np.sqrt(square[at])
    return model


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit to ``docs`` with the columns ``id``, ``text`` and ``lang``; rows without language or text are passed over."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    # First some rows of each bucket, so that no task gets more than BUCKETS times ``rows`` of one language.
    chosen = known.select("id", "lang", F.pmod(F.xxhash64("lang", "id"), F.lit(BUCKETS)).alias("bucket"))
    for keys in (["lang", "bucket"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("id"), "id")
        chosen = chosen.withColumn("n", F.row_number().over(order)).where(F.col("n") <= rows)
    chosen = chosen.select("id", "lang")
    found = known.join(F.broadcast(chosen), ["id", "lang"]).select("text", "lang").collect()
    return fit([r.text for r in found], [r.lang for r in found])


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", out_col: str = "lang_pred",
                  score_col: str = "score") -> DataFrame:
    """Add the language of ``text_col`` and its share of the words (0 to 1), keeping all other columns."""
    place, names = docs.columns.index(text_col), [c for c in docs.columns if c not in (out_col, score_col)]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches):
        for batch in batches:
            for part in text_slices(batch, place, 1 << 20):
                found, scores = predict(shared.value, part.column(place))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(found, pa.string()), pa.array(scores)],
                                                 [*names, out_col, score_col])

    return docs.mapInArrow(label, docs.select(*names).schema.add(out_col, StringType()).add(score_col, DoubleType()))


SPANS = "array<struct<start: int, end: int, language: string, chance: double>>"


def with_language_spans(docs: DataFrame, model: LanguageModel, text_col: str = "text", out_col: str = "language_spans") -> DataFrame:
    """Add the stretches of words in one language: where each starts and ends in ``text_col``, its language and mean chance.

    Places count characters from 0, the end excluded. Texts without a letter have no span.
    """
    names = [c for c in docs.columns if c != out_col]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches):
        for batch in batches:
            for part in text_slices(batch, text_col, 1 << 20):
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), language_spans(shared.value, part.column(text_col))], [*names, out_col])

    return docs.mapInArrow(label, StructType([*docs.select(*names).schema.fields, StructField(out_col, StructType.fromDDL(f"x {SPANS}")["x"].dataType)]))
