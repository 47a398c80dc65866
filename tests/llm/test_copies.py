"""Exact and near duplicates against brute force on small made-up texts."""

import hashlib
import itertools
import random
import re

import numpy as np

from tallyline.llm import exact_dedup, near_dedup
from tallyline.llm.components import connected

SCHEMA = "doc_id long, text string, digest string, name string"


def frame(spark, rows):
    """Rows with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)


def test_exact_copies_match_brute_force(spark):
    rng = random.Random(1)
    texts = ["", None, " \t", "a b", "ab", "a\nb", "abc", "ä b", "äb", "a b"]
    texts += ["".join(rng.choice("ab ") for _ in range(rng.randint(1, 30))) for _ in range(60)]
    long = "x y" * 40
    texts += [long, long + " ", long + "z", "z" + long]
    rows = list(enumerate(texts * 2))
    got = {x["doc_id"]: x for x in exact_dedup.find_copies(
        frame(spark, rows), block_chars=5, salts=3).collect()}
    groups = {}
    for number, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(
            (-len(text or ""), number))
    for squeezed, members in groups.items():
        keep = min(members)[1]
        for _, number in members:
            row = got[number]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (
                keep, len(members), number == keep)
            assert row["text_sha256"] == hashlib.sha256(squeezed.encode()).hexdigest()


def test_exact_copies_of_repeated_and_unnamed_rows(spark):
    rows = [(None, "same"), (4, "same"), (4, "same"), (None, "alone")]
    got = exact_dedup.find_copies(frame(spark, rows)).collect()
    assert sum(row["kept"] for row in got) == 2
    assert {row["keep_id"] for row in got if row["group_size"] == 3} == {4}
    assert exact_dedup.find_copies(frame(spark, []).limit(0)).count() == 0


def _sets(rows, size):
    found = {}
    for number, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        runs = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}
        found[number] = runs or ({tuple(words)} if words else set())
    return found


def test_near_groups_match_brute_force(spark):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(400)]
    rows = [(0, None), (1, ""), (2, "Single"), (3, "single"), (4, "two words"), (5, "TWO words")]
    for base in range(12):
        text = [rng.choice(words) for _ in range(rng.randint(30, 120))]
        for _ in range(rng.randint(1, 9)):
            copy = list(text)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    sets = _sets(rows, 2)
    root = {number: number for number in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
        break
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(sets, 2):
            if root[a] != root[b] and sets[a] and (
                    100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])):
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    for block in (400_000, 200):  # one block a bucket, then many
        got = {x["doc_id"]: x for x in near_dedup.near_groups(
            frame(spark, rows), words_each=2, block_shingles=block).collect()}
        assert {k: row["component_id"] for k, row in got.items()} == root
        assert {k: row["n_shingles"] for k, row in got.items()} == {
            k: len(found) for k, found in sets.items()}


def test_filter_keeps_one_of_each_group_in_all_columns(spark):
    text = " ".join(f"word{k}" for k in range(60))
    rows = [(7, text), (3, text), (3, text), (9, "something else entirely here now"), (None, text),
            (None, "")]
    docs = frame(spark, rows)
    got = near_dedup.without_near_copies(docs)
    assert got.columns == docs.columns
    assert sorted(str(x["doc_id"]) for x in got.collect()) == ["3", "9", "None", "None"]


def test_different_texts_of_one_id_are_told_apart(spark):
    text, other, third = (" ".join(f"{name}{k}" for k in range(60)) for name in "abc")
    rows = [(3, text), (7, text + " end"), (7, other), (7, third), (7, third), (8, other + " end"),
            (9, third), (9, third + " end")]
    got = near_dedup.without_near_copies(frame(spark, rows)).collect()
    assert sorted((x["doc_id"], x["text"]) for x in got) == [(3, text), (7, other), (7, third)]


def test_sketches_merge_and_estimate():
    values = np.random.default_rng(5).integers(0, 1 << 63, 999, dtype=np.uint64)
    mixed = [values[:899], values[100:]]
    sketches = [near_dedup.registers_of(values, 960) for values in mixed]
    whole = near_dedup.registers_of(np.union1d(*mixed), 960)
    assert (np.maximum(*sketches) == whole).all()
    likely = near_dedup.likely_similarity(sketches[0], sketches[1][None, :], 899, np.array([899]))
    assert abs(likely[0] - 799 / 999) < 0.08


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(40)] + [(99, 98), (98, 99), (50, 50)],
                                  "high long, low long")
    got = {x["node"]: x["root"] for x in connected(links).collect()}
    assert got == {**{k: 0 for k in range(1, 41)}, 99: 98}
