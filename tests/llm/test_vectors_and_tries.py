"""Centroids and the conversation trie against plain versions, on rows made up for the tests."""

import hashlib
import math
import random

import pytest

from tallyline.llm.centroids import cluster_vectors
from tallyline.llm.conversation_trie import gather_turns, prefix_trie

VECTORS = "vec_id long, embedding array<float>, cluster string, v string"


def vectors(spark, rows):
    """Rows with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(*row, "x", "y") for row in rows], VECTORS)


def plain_clusters(rows, clusters, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda x: hashlib.sha256(f"1:{x[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[k]) for x in zip(*members[k])] if k in members else c
                     for k, c in enumerate(centroids)]
    return sorted((i, nearest(v)[1], nearest(v)[0], centroids[nearest(v)[1]]) for i, v in kept)


def test_clusters_match_plain_version(spark):
    rng = random.Random(3)
    rows = [(k, [rng.choice((-0.5, 0.25, 1)) + rng.random() / 8 for _ in range(3)])
            for k in range(200)]
    rows += [(200 + k, [0.5, 0.5, 0.5]) for k in range(90)]
    rows += [(300, None), (301, []), (302, [1.0]), (303, [1.0, None, 1.0]),
             (304, [1.0, math.nan, 1.0]), (305, [1.0, math.inf, 1.0]), (306, [-0.0, 0.0, 0.0])]
    table = vectors(spark, rows)
    stored = [(x["vec_id"], x["embedding"]) for x in table.collect()]  # as 32-bit numbers
    for clusters in (1, 7):
        got = cluster_vectors(table, components=3, clusters=clusters).collect()
        assert sorted((x["vec_id"], x["cluster"], x["distance"], x["centroid"])
                      for x in got) == plain_clusters(stored, clusters, 3)


def test_few_and_no_vectors(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (1, [1.0, 2.0, 3.0]), (None, [0.0, 0.0, 0.0])]
    got = cluster_vectors(vectors(spark, rows), components=3).collect()
    assert len(got) == 3 and {x["distance"] for x in got} == {0}
    assert cluster_vectors(vectors(spark, rows[:1]).limit(0), components=3).count() == 0


TURNS = "conv_id long, turn long, role string, text string, path string, shard string"


def turns(spark, rows):
    return spark.createDataFrame([(*row, "x", "y") for row in rows], TURNS)


def plain_trie(rows):
    found = {}
    for c, turn, role, text in rows:
        if c is not None:
            found.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = {}, {}
    for c, mine in found.items():
        path = tuple(x[2:] for x in sorted(mine))
        ends.setdefault(path, []).append(c)
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(c)

    def node(path):
        inside = [x for x in members if x[:len(path)] == path]
        children = [x for x in inside if len(x) == len(path) + 1]
        leaves = [x for x in inside if not any(y[:-1] == x for y in members if y)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in inside if x)
        closed = ",".join(map(str, sorted(ends.get(path, []))))
        return (min(members[path]), len(path), min(members[path[:-1]]) if path else None,
                len(members[path]), len(children), len(leaves), saved,
                hashlib.sha256(closed.encode()).hexdigest())

    return sorted(map(node, members), key=str)


@pytest.mark.parametrize("shards", [1, 2, 9, 40])
def test_trie_matches_plain_version(spark, shards):
    rng = random.Random(4)
    rows = [(None, 1, "user", "no conversation"), (5000, None, None, None), (5001, 1, "", ""),
            (5002, 2, "a", "late"), (5002, None, "b", "first"), (5002, 2, "a", "late")]
    for c in range(120):
        for turn in range(rng.randint(1, 6)):
            rows.append((c, turn, rng.choice("ua"), rng.choice(("ä", "longer text"))))
    # Many equal conversations, some that go on from them, and one of many turns.
    rows += [(c, turn, "u", "same") for c in range(1000, 1150) for turn in range(4)]
    rows += [(c, 9, "u", f"goes on {c}") for c in range(1000, 1030)]
    rows += [(2000, turn, "u", "same") for turn in range(70)]
    got = prefix_trie(gather_turns(turns(spark, rows)), shards=shards).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie(rows)


def test_trie_of_nothing_and_of_silence(spark):
    gathered = gather_turns(turns(spark, [(1, 1, "u", "x")]))
    assert prefix_trie(gathered.limit(0)).count() == 0
    silent = gathered.selectExpr("conv_id", "slice(turns, 1, 0) AS turns").unionByName(
        gathered.selectExpr("conv_id + 1 AS conv_id", "NULL AS turns"))
    (root,) = prefix_trie(silent).collect()
    assert (root["conv_id"], root["depth"], root["n_convs"], root["n_leaves"]) == (1, 0, 2, 1)
    assert root["ends_sha256"] == hashlib.sha256(b"1,2").hexdigest()
