"""Finds the keys of tables that declare none."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from tallyline.sources.staging import stage

SKETCH_ERROR = 0.02
# Column sets that one pass over a table tests at once.
SETS_EACH_PASS = 48
# The lowest bits of a hash hold the number of its set.
SET_NUMBERS = 64
PAIRS_EACH_SET = 20
# A set is tested on the rows of one hash value in so many, then of all.
SHARES = (256, 16, 1)


def _repeats(rows: DataFrame, columns: list[str], sets: list[tuple[str, ...]],
             share: int = 1) -> dict[tuple[str, ...], set[frozenset[str]]]:
    """For each set of columns that is no key, the columns in which some pairs of rows agree.

    Rows are first grouped by a hash of each set's values: a set without equal
    hashes is a key.  For the others a few pairs are fetched and compared value by value.
    With a ``share`` above 1 only one hash value in so many is looked at.  Rows that
    agree have one hash, so what is found holds, but sets not found may still be no keys.
    """
    marks = F.explode(F.array(*[
        F.xxhash64(*chosen).bitwiseAND(F.lit(-SET_NUMBERS)).bitwiseOR(F.lit(k))
        for k, chosen in enumerate(sets)])).alias("mark")
    number = F.pmod("mark", F.lit(SET_NUMBERS)).cast("int").alias("set")
    high_bits = F.shiftright("mark", 16)
    alike = (rows.select(marks).where(F.pmod(high_bits, F.lit(share)) == 0)
             .groupBy("mark").count().where("count > 1"))
    picked = [x["mark"] for x in alike.groupBy(
        number, F.pmod(F.shiftright("mark", 32), F.lit(PAIRS_EACH_SET))).agg(
        F.min("mark").alias("mark")).collect()]
    pairs = (rows.select(marks, "__row").where(F.col("mark").isin(picked)).groupBy("mark")
             .agg(F.min("__row").alias("low"), F.max("__row").alias("high"))
             .select(number, "low", "high").collect()) if picked else []
    wanted = {x[side] for x in pairs for side in ("low", "high")}
    row = {x["__row"]: x for x in rows.where(F.col("__row").isin(*wanted)).collect()} if pairs else {}
    found = {}
    for x in pairs:
        low, high = row[x["low"]], row[x["high"]]
        same = frozenset(c for c in columns if low[c] == high[c])
        if x["low"] != x["high"] and same.issuperset(sets[x["set"]]):
            found.setdefault(sets[x["set"]], set()).add(same)
    for chosen in {sets[x["set"]] for x in pairs} - set(found) if share == 1 else ():  # only the hashes were equal
        if not rows.groupBy(*chosen).count().where("count > 1").isEmpty():
            found[chosen] = {frozenset(chosen)}
    return found


def minimal_keys(df: DataFrame, most_columns: int = 3) -> list[tuple[str, ...]]:
    """All minimal sets of up to ``most_columns`` columns in which no two rows agree.

    Rows that are equal in all columns count once.  Columns with a NULL, and
    nested ones, take no part.

    A sketch of each column's distinct values rules out sets that cannot tell
    so many rows apart.  The rest are tested exactly, smallest first, many in
    one pass; every two rows found to agree rule out all other sets of the
    columns they share.  Most sets that are no keys repeat so often that a small
    share of their values shows it, so hardly any but the keys are tested on all rows.
    """
    nested = (StructType, ArrayType, MapType)
    flat = [f.name for f in df.schema if not isinstance(f.dataType, nested)]
    whole = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    rows = stage(df.distinct().select(*flat, whole.alias("__row")), "distinct_rows")
    facts = rows.agg(
        F.count(F.lit(1)).alias("__n"), *[F.count(c).alias(f"__f_{c}") for c in flat],
        *[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"))).alias(f"__d_{c}")
          for c in flat]).first()
    columns = [c for c in flat if facts[f"__f_{c}"] == facts["__n"]]
    if not facts["__n"] or not columns:
        return []
    rows = rows.select(*columns, "__row")
    most = {c: math.log(max(1, facts[f"__d_{c}"]) * (1 + 6 * SKETCH_ERROR)) for c in columns}
    keys, agreeing = [], set()
    for size in range(1, most_columns + 1):
        open_sets = [s for s in itertools.combinations(columns, size)
                     if sum(most[c] for c in s) >= math.log(facts["__n"])]
        for share in SHARES:
            untested, unrefuted = open_sets, []
            while untested := [s for s in untested if not any(set(k) <= set(s) for k in keys)
                               and not any(set(s) <= same for same in agreeing)]:
                tested, untested = untested[:SETS_EACH_PASS], untested[SETS_EACH_PASS:]
                found = _repeats(rows, columns, tested, share)
                unrefuted += [s for s in tested if s not in found]
                agreeing = agreeing.union(*found.values())
            open_sets = unrefuted
        keys += open_sets
    return keys


def find_keys(tables: Mapping[str, DataFrame], most_columns: int = 3,
              at_once: int = 8) -> DataFrame:
    """One row for each table and minimal key: ``source``, ``key_columns``, ``column_count``.

    A table without a key of up to ``most_columns`` columns, an empty one
    included, gives one row with NULL and 0.  ``at_once`` tables are examined
    at a time.
    """
    spark = next(iter(tables.values())).sparkSession

    def described(name: str) -> Iterable[tuple]:
        keys = minimal_keys(tables[name], most_columns)
        return [(name, ",".join(k), len(k)) for k in keys] or [(name, None, 0)]

    with ThreadPoolExecutor(at_once) as pool:
        found = [row for rows in pool.map(described, tables) for row in rows]
    return spark.createDataFrame(found, "source string, key_columns string, column_count int")
