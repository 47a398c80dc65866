"""Removal of repeated strings against a plain search, on texts made up for the tests."""

import random
from collections import Counter

import pytest

from tallyline.llm.repeated_spans import remove_repeats

SCHEMA = "doc_id long, text string, key string, owner string, spans string, name string"


def frame(spark, rows):
    """Rows with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(*row, "a", "b", "c", "d") for row in rows], SCHEMA)


def plain(rows, length):
    texts = [(i, (text or "").encode()) for i, text in rows]
    counts = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    found = []
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if counts[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        edges = [k for k in range(len(t) + 1)
                 if (k > 0 and gone[k - 1]) != (k < len(t) and gone[k])]
        found.append((i, len(t), bytes(b for b, g in zip(t, gone) if not g),
                      list(zip(edges[::2], edges[1::2]))))
    return sorted(found, key=str)


def removed(table, **options):
    return sorted(((x["doc_id"], x["n_bytes"], bytes(x["kept"]),
                    [tuple(span) for span in x["removed"]])
                   for x in remove_repeats(table, **options).collect()), key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    noise = ["".join(rng.choice("abcdefgh ä") for _ in range(rng.randint(0, 300)))
             for _ in range(40)]
    passage = noise[0][:90] + "the passage that all of them hold"
    texts = [None, "", "short", "x" * 19, "y" * 20, "z" * 21, "q" * 500, "ab" * 90, *noise]
    texts += [noise[k] for k in (3, 3, 4)]
    for k in range(5, 30):  # near copies, and one passage in changing surroundings
        at = rng.randint(0, len(noise[k]))
        texts.append(noise[k][:at] + "#" + noise[k][at:])
        texts.append(noise[k][:rng.randint(0, 50)] + passage + noise[k][-rng.randint(1, 50):])
    return [*enumerate(texts), (None, noise[7]), (None, passage), (2, "short"), (3, noise[9])]


@pytest.mark.parametrize("options", [{}, {"most_together": 3, "salts": 1}, {"most_together": 2}])
def test_matches_plain_search(spark, rows, options):
    got = removed(frame(spark, rows), length=20, gram=8, **options)
    assert got == plain(rows, 20)


def test_long_strings_and_very_long_texts(spark):
    rng = random.Random(6)
    long = "".join(rng.choice("abcdefgh") for _ in range(1_300_000))
    rows = [(1, long), (2, "no" + long[1_048_300:1_048_900] + "no"), (3, long[500:699]),
            (4, "=" + long[700:900] + "=")]
    spans = {x[0]: x[3] for x in removed(frame(spark, rows))}
    assert spans == {1: [(700, 900), (1_048_300, 1_048_900)], 2: [(2, 602)], 3: [], 4: [(1, 201)]}


def test_no_texts(spark, rows):
    assert remove_repeats(frame(spark, rows[:3]).limit(0)).count() == 0
