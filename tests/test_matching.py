"""Ranges, queues, keys, names, parent links and postings against plain versions.

All rows are made up for the tests.
"""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyline.operators.compare import changed_rows
from tallyline.operators.hierarchy import hierarchy
from tallyline.operators.keys import _repeats, find_keys, minimal_keys
from tallyline.operators.names import compared_name, similar_names
from tallyline.operators.ranges import overlap_join, overlapping_pairs, use_up
from tallyline.plans.field_ops import milestone_paths
from tallyline.plans.variances import nearest_pairs

DAY = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def periods():
    """Periods of a few keys, one of which holds most of them; some end before they start."""
    rng = random.Random(7)
    rows = []
    for k in range(260):
        start = rng.randint(0, 300)
        length = rng.choice((-1, 0, 1, 2, 9, 250)) if k % 9 == 0 else rng.randint(0, 3)
        end = dt.datetime(9999, 12, 31) if k % 50 == 0 else DAY + dt.timedelta(start + length)
        rows.append((k, rng.choice(("hot", "hot", "hot", "a", "b", None)),
                     DAY + dt.timedelta(start), end))
    return rows


PERIOD = "id long, key string, valid_from timestamp_ntz, valid_to timestamp_ntz"


def meet(a, b):
    return (a[1] is not None and a[1] == b[1] and a[2] <= a[3] and b[2] <= b[3]
            and a[2] <= b[3] and b[2] <= a[3])


@pytest.mark.parametrize("most_together", [4, 1000])
def test_overlapping_periods(spark, periods, most_together):
    df = spark.createDataFrame(periods, PERIOD)
    got = [tuple(sorted((x["first"]["id"], x["second"]["id"]))) for x in overlapping_pairs(
        df, ["key"], most_together=most_together).collect()]
    assert sorted(got) == [(a[0], b[0]) for a, b in itertools.combinations(periods, 2)
                           if meet(a, b)]
    others = periods[::3]
    got = overlap_join(df, spark.createDataFrame(others, PERIOD), ["key"],
                       most_together=most_together).select("left.id", "right.id").collect()
    assert sorted(map(tuple, got)) == sorted(
        (a[0], b[0]) for a in periods for b in others if meet(a, b))


@pytest.mark.parametrize("step", [7, 1_000_000])
def test_queues_use_each_other_up(spark, step):
    rng = random.Random(8)
    rows = [(k, rng.choice(("hot", "hot", "a", None)), rng.random() < 0.55,
             (DAY + dt.timedelta(rng.randint(0, 20))).date(), Decimal(rng.randint(1, 900)) / 100)
            for k in range(200)]
    df = spark.createDataFrame(rows, "id long, key string, charge boolean, day date, "
                                     "size decimal(18,2)")
    got = use_up(df, ["key"], F.col("charge"), "day", ["day", "id"], "size", step).select(
        "key", "first.id", "second.id", "used").collect()
    want = []
    for key in {row[1] for row in rows}:
        sides = [[[r[0], r[4]] for r in sorted(rows, key=lambda r: (r[3], r[0]))
                  if r[1] == key and r[2] == charge] for charge in (True, False)]
        while sides[0] and sides[1]:
            used = min(sides[0][0][1], sides[1][0][1])
            want.append((key, sides[0][0][0], sides[1][0][0], used))
            for side in sides:
                side[0][1] -= used
                if not side[0][1]:
                    side.pop(0)
        want += [(key, i, None, left) for i, left in sides[0]]
        want += [(key, None, i, left) for i, left in sides[1]]
    assert sorted(map(tuple, got), key=str) == sorted(
        ((k, a, b, used.quantize(Decimal("0.01"))) for k, a, b, used in want), key=str)


def test_changed_rows(spark):
    before = [(1, None), (1, None), (None, 1), (2, 2), (3, 3)]
    after = [(1, None), (None, 1), (3, 3), (None, 4)]
    frames = [spark.createDataFrame(rows, "a int, b int") for rows in (before, after)]
    got = {tuple(x) for x in changed_rows(*frames, levels=(2, 5)).collect()}
    assert got == {(1, None, "changed", 2, 1), (2, 2, "removed", 1, 0), (None, 4, "added", 0, 1)}
    assert changed_rows(frames[0], frames[0]).count() == 0
    # Columns that swap a value and a NULL are different rows.
    swapped = spark.createDataFrame([(None, 7)], "a int, b int")
    assert changed_rows(swapped, spark.createDataFrame([(7, None)], "a int, b int")).count() == 2


def test_keys_of_tables(spark):
    rng = random.Random(9)
    rows = [(k // 4, k % 4, rng.randint(0, 3), "x" if k else None, [k]) for k in range(40)]
    table = spark.createDataFrame([*rows, *rows[:5]], "a int, b int, c int, d string, e array<int>")
    tables = {"plain": table, "keyless": table.select("c", "e"), "empty": table.limit(0)}
    got = {tuple(x) for x in find_keys(tables).collect()}
    want = set()
    for size in (1, 2, 3):
        for chosen in itertools.combinations("abc", size):
            values = {tuple(row["abc".index(c)] for c in chosen) for row in rows}
            if len(values) == len(rows) and not any(
                    set(k[1].split(",")) <= set(chosen) for k in want):
                want.add(("plain", ",".join(chosen), size))
    assert want and got == want | {("keyless", None, 0), ("empty", None, 0)}


def test_parent_links(spark):
    rng = random.Random(10)
    parent = {str(k): str(rng.randint(max(0, k - 3), k - 1)) for k in range(1, 60)}
    parent |= {"0": None, "x": "gone", "self": "self", "c1": "c2", "c2": "c3", "c3": "c1",
               "under": "c1"}
    got = {x["id"]: x for x in hierarchy(spark.createDataFrame(
        list(parent.items()), "id string, parent_id string")).collect()}
    below = Counter()
    for start in parent:
        line = [start]
        while parent.get(line[0]) in parent and line[0] not in line[1:]:
            line.insert(0, parent[line[0]])
        row = got[start]
        assert row["in_cycle"] == (line[0] in line[1:])
        if row["in_cycle"]:
            assert (row["root_id"], row["depth"], row["path"], row["below"]) == (None,) * 4
        else:
            assert (row["root_id"], row["depth"], row["path"]) == (
                line[0], len(line) - 1, "/".join(line))
            below.update(line[:-1])
    assert all(x["below"] == below[i] for i, x in got.items() if not x["in_cycle"])


def edits(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def test_similar_names_miss_no_pair(spark):
    rng = random.Random(11)
    names = {"".join(rng.choice("abé ") for _ in range(rng.randint(1, 7))) for _ in range(90)}
    names = sorted(names | {"a", "ab"})
    left, right = names[::2], names[1::2]
    frames = [spark.createDataFrame([(x,) for x in side], "name string") for side in (left, right)]
    for most in (0, 1, 2):
        got = {tuple(x) for x in similar_names(*frames, most).collect()}
        assert got == {(a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= most}


def test_planted_typing_errors_are_found(spark):
    rng = random.Random(12)
    names = sorted({" ".join("".join(rng.choice("aeioubdlmnrst") for _ in range(rng.randint(4, 8)))
                             for _ in range(2)) for _ in range(200)})
    typed = {}
    for name in names:
        at = rng.randrange(len(name) - 1)
        typed[name[:at] + name[at + 1] + name[at] + name[at + 2:]] = name
    pairs = similar_names(spark.createDataFrame([(x,) for x in typed], "name string"),
                          spark.createDataFrame([(x,) for x in names], "name string")).collect()
    best = defaultdict(list)
    for x in pairs:
        best[x["left_name"]].append((x["distance"], x["right_name"]))
    assert sum(min(best[x])[1] == name for x, name in typed.items() if x in best) >= 0.9 * len(typed)
    spaced = spark.createDataFrame([(" \tAnn\n  LEE ",)], "n string").select(compared_name("n"))
    assert spaced.first()[0] == "ann lee"


def test_nearest_pairs():
    rng = random.Random(13)
    for _ in range(300):
        costs, entries = ([(rng.randint(0, 12), k) for k in rng.sample(range(99), rng.randint(0, 9))]
                          for _ in range(2))
        found = {}
        for _, cost, entry in sorted((abs(a - b), i, j) for a, i in costs for b, j in entries
                                     if abs(a - b) <= 3):
            if cost not in found and entry not in found.values():
                found[cost] = entry
        assert nearest_pairs(costs, entries, 3) == found


def test_milestone_paths(spark):
    def dated(job, *steps):
        return [(job, name, day and DAY + dt.timedelta(day)) for name, day in steps]

    rows = [*dated(1, ("Date Received", 1), ("Date Contacted", 2), ("Date Inspected", 3)),
            *dated(2, ("Date Received", 5), ("Date Inspected", 2), ("Date Inspected", 9),
                   ("Date Started", 9), ("Date Started", 9), ("Date Closed", None)),
            *dated(3, ("Date Paid", 1))]
    got = {x["job_id"]: tuple(x)[1:] for x in milestone_paths(spark.createDataFrame(
        rows, "job_id long, date_name string, value timestamp_ntz")).collect()}
    assert got == {
        1: ("received>contacted>inspected", "", "", "", 1),
        2: ("inspected>received>inspected>started", "contacted,work_authorized,estimate_approved",
            "inspected", "inspected", 1)}


def test_keys_are_found_without_moving_every_row_for_each_set(spark):
    """A repeat among many rows refutes a set on a share of them; a single one still counts."""
    rows = spark.range(20000).select(
        "id", (F.col("id") % 5000).alias("a"), F.col("id").cast("int").alias("b"),
        F.when(F.col("id") == 7, 8).otherwise(F.col("id")).alias("once_repeated"))
    columns = ["id", "a", "b", "once_repeated"]
    marked = rows.withColumn("__row", F.xxhash64("id"))
    sets = [("a",), ("b",), ("once_repeated",)]
    assert set(_repeats(marked, columns, sets, share=256)) == {("a",)}
    assert set(_repeats(marked, columns, sets)) == {("a",), ("once_repeated",)}
    assert minimal_keys(rows) == [("id",), ("b",), ("a", "once_repeated")]
