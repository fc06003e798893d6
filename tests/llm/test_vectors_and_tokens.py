"""Vector search and token alignment against brute-force versions. All vectors, texts and turns are made up by the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from waferlens.llm import jobs, token_alignment, vector_search
from waferlens.llm.conversation_trie import conversation_trie

VECTORS = "vec_id long, embedding array<float>, rank string"


def neighbours(spark, rows, k=5):
    vectors = vector_search.usable_vectors(spark.createDataFrame(rows, VECTORS))
    found = vector_search.nearest_neighbours(vectors.where("id % 3 = 0"), vectors, vector_search.fit_index(vectors, k, recall=1.0), k)
    out = defaultdict(list)
    for r in sorted(found.collect()):
        out[r.query_id].append((r.rank, r.vec_id, r.score))
    return out


def exact(rows, k=5):
    good = {i: np.array(v, float) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    dot = lambda a, b: float((a * b).sum())
    return {q: [(n + 1, i, s) for n, (s, i) in enumerate(sorted(((dot(x, good[i]), i) for i in good if i != q), key=lambda t: (-t[0], t[1]))[:k])]
            for q, x in good.items() if q % 3 == 0}


def test_small_tables_with_odd_rows_are_searched_exactly(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6)], "x") for i in range(40)]
    rows += [(i, rows[0][1], None) for i in range(40, 70)]
    rows += [(90, None, "x"), (91, [0.0] * 6, "x"), (93, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (96, [math.nan] + [1.0] * 5, "x"),
             (99, [math.inf] + [1.0] * 5, "x"), (None, [1.0] * 6, "x"), rows[3], rows[50], (102, [200.0] * 6, "x")]
    got, want = neighbours(spark, rows), exact(rows)
    assert set(got) == {q for q in want}
    for q in want:
        assert [s for *_, s in got[q]] == [s for *_, s in want[q]]
        assert got[q] == want[q]


def test_tables_without_usable_vectors(spark):
    assert not neighbours(spark, [])
    assert not neighbours(spark, [(0, None, "x"), (3, [0.0], "x")])
    assert not neighbours(spark, [(0, [1.0], "x")])


def test_recall_on_stored_vectors(spark, data_dir):
    found = jobs.nearest_vectors(spark, f"{data_dir}/sf0.01").toPandas()
    table = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").toPandas()
    x, ids = np.stack(table.embedding).astype(float), table.vec_id.to_numpy()
    hits = 0
    for q, rows in found.groupby("query_id"):
        near = x @ x[ids == q][0]
        near[ids == q] = -np.inf
        hits += len(set(ids[np.argsort(-near)[:20]]) & set(rows.vec_id))
        assert sorted(rows["rank"]) == list(range(1, 21))
    assert hits >= 0.9 * len(found) and found.query_id.nunique() == sum(ids % 20 == 0)


def test_partial_distances_drop_none_of_the_nearest():
    rng = np.random.default_rng(2)
    q, c = rng.standard_normal((9, 40)), rng.standard_normal((3000, 40))
    qi, ci = vector_search.scan(q, c, 10)
    far = ((q[:, None] - c) ** 2).sum(axis=2).argsort(axis=1)[:, :10]
    assert np.mean([len(set(far[i]) & set(ci[qi == i])) for i in range(9)]) >= 9.8


@pytest.mark.parametrize("seed", range(20))
def test_common_ends_equal_a_plain_intersection(seed):
    rng = random.Random(seed)
    n = rng.choice([1, 5, 60, 400])
    a, b = (sorted({*rng.sample(range(1, n + 1), max(1, int(n * rng.random()))), n}) for _ in range(2))
    if seed % 3 == 0:
        b = [x for x in a[:-1] if rng.random() < 0.95] + [n]
    a_ends, b_ends = token_alignment.common_ends(a, b)
    both = sorted(set(a) & set(b))
    assert a_ends.tolist() == [a.index(x) + 1 for x in both] and b_ends.tolist() == [b.index(x) + 1 for x in both]


TEXTS = [None, "", " ", "a", "Hello there, hello there!", "naïve café — 東京 🙂\n\n\tx", "<s> <|endoftext|> <0x41> ", "a▁b", "1234567 89", "\x00 \x7f",
         "x" + " " * 3000 + "y", "schön " * 300, "the end of the line " * 40, "abababab" * 30, "Hello there, hello there!"]


def test_links_equal_a_plain_count(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 100)
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", 9)
    from tokenizers import Tokenizer
    import sentencepiece
    first, second = token_alignment.default_files()
    a_model, b_model = Tokenizer.from_file(first), sentencepiece.SentencePieceProcessor(model_file=second)
    a_model.encode_special_tokens = True
    want, held = {}, Counter()
    for i, text in enumerate(TEXTS):
        a = a_model.encode(" " + (text or ""), add_special_tokens=False)
        b = b_model.encode(text or "", out_type=str)
        spell = [re.fullmatch("<0x(..)>", x) for x in b]
        b_bytes = [bytes([int(m[1], 16)]) if m else x.replace("▁", " ").encode() for m, x in zip(spell, b)]
        if not text or b"".join(b_bytes) != b" " + text.encode():
            want[i] = ([], [])
            continue
        # Offsets in characters become offsets in bytes where a token ends within a character too.
        a_bytes = [token_alignment.byte_level_encoder(first).spelled[t] for t in a.ids]
        assert b"".join(a_bytes) == b" " + text.encode()
        ends = [np.cumsum([len(x) for x in part]).tolist() for part in (a_bytes, b_bytes)]
        groups, low = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[t for t, e in zip(ids, part) if low < e <= end] for ids, part in zip((a.ids, b_model.encode(text)), ends)])
            low = end
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        want[i] = (groups, links)
        held.update(set(links))
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.tokenizer_links(spark, str(tmp_path)).collect()}
    assert len(got) == len(TEXTS)
    for i, (groups, links) in want.items():
        said = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert tuple(got[i])[1:] == (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                                     sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links),
                                     hashlib.sha256(said.encode()).hexdigest() if groups else ""), TEXTS[i]


def test_aligned_tokens_keep_other_columns(spark):
    docs = spark.createDataFrame([(None, "one two", 3), (7, None, 4)], "doc_id long, text string, a_ids int")
    rows = {r.text: r for r in token_alignment.with_aligned_tokens(docs).collect()}
    assert rows["one two"].a_ends[-1] == len(rows["one two"].a_ids) and rows["one two"].doc_id is None
    assert rows[None].a_ids == [] == rows[None].b_ends
    assert token_alignment.link_report(docs.limit(0)).count() == 0


def test_trie_of_long_conversations(spark):
    turns = [(c, t, "user", f"w{t} x") for c in range(6) for t in range(5 + 4 * c)]
    nodes, ends = conversation_trie(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), width=3)
    rows = sorted(nodes.collect(), key=lambda r: r.depth)
    assert [r.depth for r in rows] == list(range(26)) and ends.count() == 6
    assert [r.n_convs for r in rows] == [6] * 6 + [5] * 4 + [4] * 4 + [3] * 4 + [2] * 4 + [1] * 4
    assert all(r.n_leaves == 1 for r in rows)
    assert rows[0].saved_words == sum((r.n_convs - 1) * 2 for r in rows[1:])
    assert rows[6].conv_id == 1 and rows[6].parent_conv_id == 0 and rows[-1].n_children == 0
