"""Classifiers on texts they have not seen, piece encoding against SentencePiece, and the whole corpus pipeline.

All texts and labels are made up by the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from waferlens.llm import language, quality, subwords, toxicity

ODD = [None, "", " ", "\n\n", "x", "123 !?", "é" * 3000, "word " * 5000, "a\x00b", "漢字 🙂"]
WORDS = {"aa": ["lorem", "ipsum", "dolor", "amet", "ünter"], "bb": ["wafer", "probe", "chips", "yield", "étch"]}


def texts(rng, lang="aa", n=30, extra=()):
    words = [rng.choice(WORDS[lang]) + rng.choice("aeiou") for _ in range(n)]
    for x in extra:
        words[rng.randrange(n)] = x
    return " ".join(words)


def scores_of(df, column="score"):
    return {r.doc_id: r[column] for r in df.collect()}


def test_quality_separates_unseen_texts_and_scores_odd_ones(spark):
    rng = random.Random(1)
    rows = [(i, texts(rng) if i % 4 else texts(rng).upper() + "!!", "s", int(i % 4 > 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "id long, text string, score string, label int").repartition(3)
    model = quality.train(docs.where("id < 160").select("id", "text"), docs.where("id < 160").select("id", "label"))
    new = docs.where("id >= 160").withColumnRenamed("id", "doc_id")
    got = scores_of(quality.with_quality(new, model))
    assert all((s >= 0.3) == (d % 4 > 0) for d, s in got.items()) and len(got) == 80
    odd = quality.with_quality(spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string"), model)
    assert all(0 <= s <= 1 for s in scores_of(odd).values())
    nothing = quality.train(docs.select("id", "text"), docs.where("id < 0").select("id", "label"))
    assert set(scores_of(quality.with_quality(new, nothing)).values()) == {0.5}


def test_toxicity_is_learned_from_confirmed_and_unlabelled_texts(spark):
    rng = random.Random(2)
    bad = ["vilest", "vilester", "nastyword"]
    rows = [(i, texts(rng, extra=[rng.choice(bad)] * 2 if i % 5 == 0 else ()), int(i % 5 == 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "id long, text string, label int").repartition(3)
    seen = docs.where("id < 700")
    model = toxicity.train(seen.select("id", "text"), seen.where("id % 2 = 0").select("id", "label"))
    new = docs.where("id >= 700").select(F.col("id").alias("doc_id"), "text")
    got = scores_of(toxicity.with_toxicity(new, model))
    assert np.mean([(s >= 0.3) == (d % 5 == 0) for d, s in got.items()]) > 0.97
    odd = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    assert all(s < 0.3 for s in scores_of(toxicity.with_toxicity(odd, model)).values())
    nothing = toxicity.train(docs.select("id", "text"), docs.where("id < 0").select("id", "label"))
    assert max(scores_of(toxicity.with_toxicity(new, nothing)).values()) < 0.01


def test_language_labels_words_in_switched_text(spark):
    rng = random.Random(3)
    rows = [(i, texts(rng, "ab"[i % 2] * 2), "ab"[i % 2] * 2) for i in range(120)] + [(500, None, "aa"), (501, "x", None)]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    model = language.train(docs)
    new = [(0, texts(rng, "aa")), (1, texts(rng, "bb")), (2, texts(rng, "aa", 40) + " " + texts(rng, "bb", 10)), (3, None), (4, "12 ?")]
    got = language.with_language(spark.createDataFrame(new, "doc_id long, text string"), model)
    assert scores_of(got, "lang_pred") == {0: "aa", 1: "bb", 2: "aa", 3: "und", 4: "und"}
    assert scores_of(got)[2] == pytest.approx(0.8, abs=0.05)
    chances = language.word_chances(model, language.split_letters(pa.array([new[2][1]])))
    assert (chances.argmax(axis=1) == [0] * 40 + [1] * 10).all()
    spans = {r.doc_id: r.language_spans for r in language.with_language_spans(got, model).collect()}
    switch = len(" ".join(new[2][1].split()[:40]))
    assert [tuple(s)[:3] for s in spans[2]] == [(0, switch, "aa"), (switch + 1, len(new[2][1]), "bb")] and all(s.chance > 0.5 for s in spans[2])
    assert [s.language for s in spans[0]] == ["aa"] and [s.language for s in spans[1]] == ["bb"] and spans[3] == spans[4] == []
    odd = language.with_language(spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string"), model)
    assert all(0 <= s <= 1 for s in scores_of(odd).values())
    nothing = language.train(docs.where("id < 0"))
    assert set(scores_of(language.with_language(got, nothing), "lang_pred").values()) == {"und"}
    assert all(r.language_spans == [] for r in language.with_language_spans(got, nothing).collect())


def test_word_chances_equal_the_sum_over_all_paths():
    rng = np.random.default_rng(4)
    evidence, transitions, first = rng.normal(size=(7, 3)), rng.normal(size=(3, 3)), np.array([0, 2, 2, 7])
    chain = language.forward_backward(evidence, first, transitions)
    got = chain.words()
    for a, b in ((0, 2), (2, 7)):
        total, pairs = np.zeros((b - a, 3)), np.zeros((b - a - 1, 3, 3))
        for path in np.ndindex(*[3] * (b - a)):
            chance = np.exp(sum(evidence[a + i, x] for i, x in enumerate(path)) + sum(transitions[x, y] for x, y in zip(path, path[1:])))
            for i, x in enumerate(path):
                total[i, x] += chance
            for i, (x, y) in enumerate(zip(path, path[1:])):
                pairs[i, x, y] += chance
        assert np.allclose(chain.pairs(np.arange(a, b - 1)), pairs / pairs.sum(axis=(1, 2), keepdims=True))
        assert np.allclose(got[a:b], total / total.sum(axis=1, keepdims=True))


@pytest.fixture(scope="module")
def pieces():
    return subwords.load_pieces(subwords.default_model())


def best_score(text: str, known: dict, unknown: float) -> float:
    """The highest total over all splits of one text, place by place."""
    best = [0.0] + [-np.inf] * len(text)
    for i in range(len(text)):
        if text[i] not in known:
            best[i + 1] = max(best[i + 1], best[i] + unknown)
        for j in range(i + 1, min(len(text), i + 48) + 1):
            best[j] = max(best[j], best[i] + known.get(text[i:j], -np.inf))
    return best[-1]


def test_pieces_are_the_best_split(pieces):
    model = sentencepiece.SentencePieceProcessor(model_file=subwords.default_model())
    known = {model.id_to_piece(i).replace("▁", " "): model.get_score(i) for i in range(259, model.get_piece_size())}
    unknown = min(known.values()) - subwords.UNKNOWN_PENALTY
    rng = random.Random(5)
    lines = ["".join(rng.choice(["wafer", " ", "  ", "é", "probe", "漢", "th", "e", "\n", "Q"]) for _ in range(12)) for _ in range(300)]
    for line, own in zip(lines, subwords.encode(pa.array(lines), pieces).to_pylist(), strict=True):
        in_bytes = sum(c not in known for c in line)
        score = sum(model.get_score(i) for i in own if not model.is_byte(i)) + in_bytes * unknown
        assert score == best_score(" " + line, known, unknown), line
        assert model.decode(own) == line


def test_every_text_survives_encoding_and_decoding(spark, pieces):
    rng = random.Random(6)
    rows = ODD + ["▁ mark", " lead", "trail "] + ["".join(chr(rng.choice([32, 97, 10, 233, 0x4E2D, 0x1F600, rng.randint(1, 0xD7FF)]))
                                                  for _ in range(rng.randint(0, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(rows)], "doc_id long, text string, decoded string")
    got = subwords.with_decoded_text(subwords.with_piece_ids(docs, pieces), pieces)
    assert scores_of(got, "decoded") == {i: t or "" for i, t in enumerate(rows)}
    assert subwords.decode(pa.array([[pieces.byte_ids[0xC3].item()], None]), pieces).to_pylist() == ["�", ""]


def test_a_piece_beyond_a_word_is_refused():
    with pytest.raises(ValueError):
        subwords.build_pieces([b"a b"], [0.0], list(range(256)), [True])


def test_pipeline_stages_take_effect_and_keep_the_columns(spark, tmp_path):
    rng = random.Random(7)
    passage = texts(rng, "bb", 20)
    body = [texts(rng, "ab"[i % 2] * 2, 60) for i in range(80)]
    body += [body[0], body[1] + " x", passage, texts(rng, "aa", 30) + " " + passage] + [t.upper() + "!!" for t in body[:30]]
    run = "\n".join(texts(rng, "aa", 12) for _ in range(4))
    body += [f"{texts(rng, 'aa', 50)}\n{run}", f"{texts(rng, 'bb', 50)}\n{run}", None, ""]
    docs = [(i, t, "aa", "src", len(t or "")) for i, t in enumerate(body)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(not 84 <= i < 114), 0) for i in range(114)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    frame, sizes = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, frame, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        before, frame = frame, spark.read.parquet(f"{tmp_path}/{i}")
        sizes.append({r.doc_id: r for r in frame.collect()})
        assert i == 4 or frame.schema == before.schema
    good, lines, single, clean, encoded = sizes
    assert not set(good) & set(range(84, 114)) and set(range(84)) <= set(good)
    assert set(lines) == set(good) and run in lines[114].text and run not in lines[115].text
    assert 80 not in single and 0 in single and {82, 83} <= set(single)
    assert set(single) - set(clean) == {82, 83}
    assert all(r.round_trip and r.n_pieces == len(r.piece_ids) for r in encoded.values())
    assert set(encoded) == set(clean) == {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
