"""SimHash groups, benchmark passages and repeated spans against brute-force versions.

All texts are made up by the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from waferlens.llm import decontamination, repeated_spans, simhash
from waferlens.llm.components import connected_components

BLANKS = r"[^\x20\x09-\x0D]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts(seed: int, n: int = 60) -> list:
    """Random texts over few words, with copies, small edits, shared passages and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["the", "Of", "é", "x-1", "wafer", "and,", "b%d" % rng.randint(0, 300)])
    passage = [word() for _ in range(50)]
    texts = [None, "", "  \n", "one", "ONE", "one two", "a " * 200]
    for _ in range(n):
        words = [word() for _ in range(rng.randint(1, 150))]
        if rng.random() < 0.3:
            at = rng.randint(0, len(words))
            cut = rng.randint(0, 20)
            words[at:at] = passage[cut:]
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    texts += [texts[12], texts[12], texts[20], texts[20] + " more"]
    return texts


def frame(spark, texts):
    rows = [(i, t, "fp", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, key int").repartition(3)


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_spans_match_brute_force(spark, seed):
    texts = made_up_texts(seed)
    words = [re.findall(BLANKS, t or "") for t in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    want = {}
    for d, w in enumerate(words):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        want[d] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = {r.id: (r.n_words, r.n_removed, r.kept_sha256)
           for r in repeated_spans.repeated_span_report(frame(spark, texts)).collect()}
    assert got == want
    assert sum(v[1] for v in want.values()) > 100
    kept = {r.id: r.kept_text for r in repeated_spans.remove_repeated_spans(frame(spark, texts)).collect()}
    assert {d: hashlib.sha256(t.encode()).hexdigest() for d, t in kept.items()} == {d: v[2] for d, v in want.items()}


def test_compacted_paths_hold_whole_repeats(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(["x"] + words), " ".join(words + ["y"]), " ".join(["z"] + words[:60])]
    paths = {r.key: list(zip(r.starts, r.ends, r.copies)) for r in repeated_spans.repeated_paths(frame(spark, texts)).collect()}
    assert sorted(paths.values()) == sorted([
        [(1, 61, 3), (27, 101, 2)], [(0, 60, 3), (26, 100, 2)], [(1, 61, 3)]])


@pytest.mark.parametrize("block", [10 ** 6, 300])
def test_benchmark_passages_match_brute_force(spark, block):
    texts = made_up_texts(3)
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = [(0, "Wafer ONE x"), (1, None), (2, "..."), (3, "b7"), (None, "b8 of")]
    items += [(10 + i, " ".join((texts[k] or "").split()[5:5 + 9 * i])) for i, k in enumerate((12, 20, 30, 31, 32, 33))]
    items += [items[-1], (99, items[-1][1])]
    words = [re.findall(pattern, lower(t)) for t in texts]
    want = {}
    for d, w in enumerate(words):
        hit, found = set(), set()
        for name, text in items:
            own = re.findall(pattern, lower(text))
            for j in range(max(1, len(own) - 12) if own else 0):
                window = own[j:j + 13]
                for i in range(len(w) - len(window) + 1):
                    if w[i:i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        found |= {name} - {None}
        want[d] = (len(w), sorted(hit), sorted(found))
    got = decontamination.find_benchmark_passages(
        frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"), block_characters=block)
    assert {r.doc_id: (r.n_words, sorted(r.hit_words), sorted(r["items"])) for r in got.collect()} == want
    assert any(v[1] for v in want.values())


def plain_simhash(text) -> int:
    words = re.findall(BLANKS, lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    texts = made_up_texts(4, 150)
    prints = [plain_simhash(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    got = {r.id: (r.fingerprint % (1 << 64), r.component_id)
           for r in simhash.near_duplicate_groups(frame(spark, texts)).collect()}
    assert got == {i: (prints[i], group[i]) for i in range(len(texts))}
    assert sum(g != i for i, g in enumerate(group)) > 5


def test_links_find_all_close_fingerprints(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64)]
    for _ in range(300):
        near = rng.choice(prints[-40:])
        for b in rng.sample(range(64), rng.randint(1, 4)):
            near ^= 1 << b
        prints.append(near)
    signed = [p - (1 << 64) if p >> 63 else p for p in set(prints)]
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    got = components_of([(r.a, r.b) for r in simhash.links(df).collect()])
    mask = (1 << 64) - 1
    want = components_of([(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 2])
    assert got == want
    with pytest.raises(ValueError):
        simhash.links(df, 3)


def components_of(links) -> dict:
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for v in sorted(near):
        todo = [v] if v not in out else []
        while todo:
            u = todo.pop()
            if u not in out:
                out[u] = v
                todo += near[u]
    return out


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3), (200, 7), (201, 200), (8, 7)]
    df = spark.createDataFrame(links, "a long, b long")
    assert {r.node: r.component for r in connected_components(df).collect()} == components_of([x for x in links if x[0] != x[1]])
    assert connected_components(df.where("a < 0")).count() == 0


def test_empty_tables_give_empty_results(spark):
    docs = frame(spark, ["x"]).where("doc_id < 0")
    items = spark.createDataFrame([(1, "x y")], "item_id long, text string")
    assert repeated_spans.repeated_span_report(docs).count() == 0
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert decontamination.find_benchmark_passages(docs, items).count() == 0
    none = decontamination.find_benchmark_passages(frame(spark, ["x y"]), items.where("item_id < 0")).first()
    assert (none.n_words, none.hit_words, none["items"]) == (2, [], [])


def test_repeated_rows_keep_their_own_results(spark):
    docs = spark.createDataFrame([(1, "x y z"), (1, "x y z"), (1, "other"), (None, "x y z")], "doc_id long, text string")
    assert repeated_spans.repeated_span_report(docs).count() == 4
    assert [r.component_id for r in simhash.near_duplicate_groups(docs).orderBy(F.col("id")).collect()] == [1, 1, 1, 1]
    items = spark.createDataFrame([(5, "y")], "item_id long, text string")
    assert decontamination.find_benchmark_passages(docs, items, block_characters=1).count() == 4


def test_one_row_of_each_group_stays(spark):
    same, other = "x y z", "quite another text"
    rows = [(5, other), (5, same), (3, same), (3, same), (None, same), (None, None), (7, ""), (8, "alone here now"), (None, "no id at all")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, row string").repartition(3)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = [(r.doc_id, r.text) for r in kept.collect()]
    assert sorted(got, key=repr) == sorted([(5, other), (3, same), (7, ""), (8, "alone here now"), (None, "no id at all")], key=repr)
    assert simhash.drop_near_duplicates(docs.where("doc_id < 0")).count() == 0
