"""Line runs, shard placement and edit-sensitive fingerprints. All texts are made up by the tests."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from waferlens.llm import line_runs, order_minhash, shard_tree


def made_up_lines(seed: int) -> list:
    rng = random.Random(seed)
    run = [f"shared {i}" for i in range(9)]
    texts = [None, "", "\n\n\n\n", "one line", "a\nb\nc", "a\n\nb\n \nc\nd", "a\nb"]
    for _ in range(60):
        lines = [rng.choice(["", "x", "y", f"own {rng.random()}", f"own {rng.random()}"]) for _ in range(rng.randint(1, 12))]
        if rng.random() < 0.5:
            cut = rng.randint(0, 8)
            lines[rng.randint(0, len(lines)):0] = run[cut:cut + rng.randint(1, 9)]
        texts.append("\n".join(lines))
    return texts + [texts[20], "z\n" * 50, "\n".join(run * 3)]


@pytest.mark.parametrize("run_lines", [1, 3])
def test_line_runs_match_brute_force(spark, run_lines):
    texts = made_up_lines(run_lines)
    seen, want = set(), {}
    for d, text in enumerate(texts):
        lines = (text or "").split("\n") if text is not None else []
        full = [i for i, x in enumerate(lines) if x.strip(" ")]
        gone = set()
        for i in range(len(full) - run_lines + 1):
            window = tuple(lines[j] for j in full[i:i + run_lines])
            if window in seen:
                gone |= set(range(full[i], full[i + run_lines - 1] + 1))
            seen.add(window)
        want[d] = (None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone))
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], "doc_id long, text string, key string, n_lines int")
    got = line_runs.delete_repeated_runs(docs.repartition(3), run_lines=run_lines)
    assert got.columns == ["doc_id", "text", "key", "n_lines", "n_deleted"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_deleted) for r in got.collect()} == want
    assert line_runs.delete_repeated_runs(docs.where("doc_id < 0")).count() == 0


def test_winnowing_finds_every_run_of_a_window(spark):
    texts = [f"own {d}\n" + "\n".join(f"s{i}" for i in range(d % 5, d % 5 + 8)) + "\nend" for d in range(12)]
    docs = spark.createDataFrame([(d, d, t) for d, t in enumerate(texts)], "id long, key long, text string")
    hashed = docs.select("id", "key", line_runs._lines("text").alias("lines"))
    found = {tuple(r) for r in line_runs.winnowed_repeats(hashed).collect()}
    # From the sixth text on, a whole run repeats an earlier one: there is a match within any three of its lines.
    assert all({(d, n), (d, n + 1), (d, n + 2)} & found for d in range(5, 12) for n in range(1, 7))
    assert all(any(texts[d].split("\n")[n] in t.split("\n") for t in texts[:d]) for d, n in found)


def test_a_long_passage_repeated_on_a_single_line_goes(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    texts = [f"first\n{passage}\n\nend", f"second\n{passage}", passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_deleted) for r in line_runs.delete_repeated_runs(docs).collect()}
    assert got == {0: (texts[0], 0), 1: ("second", 1), 2: ("", 1)}


def test_shards_are_even_and_growth_only_fills_the_new_one(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 7 > 0, F.concat(F.lit("é"), "id")).alias("text"),
                                      F.lit(1).alias("shard"))
    rows = shard_tree.assign_shards(docs, 40).collect()
    assert len(rows) == 40_000
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(40)) and min(sizes.values()) > 850 and max(sizes.values()) < 1150
    assert all(r.grown_shard in (r.shard, 40) for r in rows)
    assert 800 < sum(r.grown_shard == 40 for r in rows) < 1150
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    for r in rows[:200]:
        text = f"é{r.id}".encode() if r.id % 7 else b""
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))


def test_slots_stay_gapless_over_many_groups(spark, monkeypatch):
    monkeypatch.setattr(shard_tree, "ROWS_PER_GROUP", 10)
    df = spark.createDataFrame([(i % 50 or None, i % 3) for i in range(500)], "id int, shard int")
    rows = shard_tree.with_slots(df, ["id"]).collect()
    for shard in range(3):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))


def test_a_weight_change_moves_rows_only_through_changed_branches(spark):
    tree = shard_tree.even_tree(40)
    heavier = shard_tree.with_weight(tree, 13, 3.0)
    rows = spark.range(20_000).select(shard_tree.shard_of(F.col("id"), tree).alias("a"), shard_tree.shard_of(F.col("id"), heavier).alias("b"))
    place = {s.number: s for s in tree}
    moved = rows.where("a <> b").collect()
    assert moved
    for r in moved:
        old, new, changed = place[r.a], place[r.b], place[13]
        assert new.region == changed.region
        if old.region == new.region:
            assert new.rack == changed.rack
            if old.rack == new.rack:
                assert new.number == 13


def plain_entries(text: str) -> list:
    """The fingerprint by the book: number the runs, rank them, take the least, in text order."""
    k = min(order_minhash.KMER_CHARS, len(text))
    runs = [text[i:i + k] for i in range(len(text) - k + 1)]
    hashes = {r: order_minhash.RunningHash(np.array([ord(c) + 1 for c in r], np.uint64)).between(np.array([0]), np.array([k]))[0] for r in runs}
    seen, members = Counter(), []
    for r in runs:
        members.append(int(order_minhash.mix(np.array([int(hashes[r]) + seen[r] * 0x9E3779B97F4A7C15 & (1 << 64) - 1], np.uint64))[0]) >> 32)
        seen[r] += 1
    out = []
    for order in order_minhash._ORDERS.tolist():
        ranked = sorted(range(len(runs)), key=lambda i: (members[i] * order & 0xFFFFFFFF, i))[:order_minhash.TUPLE]
        out.append(tuple(runs[i] for i in sorted(ranked)))
    return out


def test_fingerprint_agrees_with_the_definition():
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab cé") for _ in range(n)) for n in (14, 40, 300, 2500)] + ["na" * 60]
    for a in texts:
        for b in (a, a[: len(a) // 2] + texts[2][: len(a) // 2], texts[1]):
            same = [x == y for x, y in zip(plain_entries(a), plain_entries(b))]
            assert (order_minhash.order_minhash(a) == order_minhash.order_minhash(b)).tolist() == same


def test_likeness_follows_edits_and_order(spark):
    rng = random.Random(2)
    text = "".join(rng.choice("abcdefgh ") for _ in range(4000))
    other = "".join(rng.choice("abcdefgh ") for _ in range(4000))
    rows = [(1, text, text), (2, text, text[:3900] + other[:100]), (3, text, text[:2000] + other[:2000]), (4, text, text[2000:] + text[:2000]),
            (5, text, other), (6, None, ""), (7, "short", "short"), (8, "short", "shorn")]
    df = spark.createDataFrame(rows, "doc_id int, a string, b string")
    df = order_minhash.with_fingerprint(order_minhash.with_fingerprint(df, "a", "fa"), "b", "fb")
    near = {r.doc_id: r for r in df.select("doc_id", order_minhash.likeness(F.col("fa"), F.col("fb")).alias("near"),
                                           order_minhash.as_text(F.col("fa")).alias("text")).collect()}
    assert near[1].near == near[6].near == near[7].near == 1 and near[5].near == near[8].near == 0
    assert 1 > near[2].near > near[3].near > 0
    assert near[2].near > near[4].near > 0
    assert all(len(r.text) == 8 * order_minhash.SKETCHES for r in near.values())
