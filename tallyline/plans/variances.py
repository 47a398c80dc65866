"""The postings behind the variances between job cost and the general ledger.

Postings of both sides are matched in stages, each on what the last one left:
one to one on the same day, one to one within a few days, then whole months
whose sums agree.  What stays open adds up to the variance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.plans.costs import job_cost_transactions
from tallyline.plans.ledger import income_expense_rows
from tallyline.sources.staging import stage
from tallyline.sources.tables import read_table

COST, LEDGER = "cost", "ledger"
ACCOUNT = ("dbid", "batch", "account")


def _postings(txns: DataFrame, ledger_entries: DataFrame) -> DataFrame:
    """Both sides in one layout; a ledger amount is what it takes to balance the cost."""
    amount = -F.coalesce(F.col("credit") + F.col("debit"), F.lit(0))
    cost = txns.select(
        F.lit(COST).alias("side"), F.col("row_id").alias("id"), "dbid", "batch",
        F.col("full_account").alias("account"), "accounting_date",
        F.col("amount").cast("decimal(19,2)").alias("amount"))
    ledger = income_expense_rows(ledger_entries).select(
        F.lit(LEDGER).alias("side"), F.col("entry_id").alias("id"), *ACCOUNT, "accounting_date",
        amount.cast("decimal(19,2)").alias("amount"))
    return cost.unionByName(ledger)


def _match_same_day(postings: DataFrame) -> DataFrame:
    """Add ``other_id``: the n-th cost of an account, day and amount meets the n-th posting."""
    alike = [*ACCOUNT, "accounting_date", "amount"]
    numbered = postings.withColumn("n", F.row_number().over(
        Window.partitionBy(*alike, "side").orderBy("id")))
    pair = Window.partitionBy(*alike, "n")

    def of(side: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col("id"))).over(pair)

    return numbered.withColumn("other_id", F.when(F.col("side") == COST, of(LEDGER))
                               .otherwise(of(COST))).drop("n")


def nearest_pairs(costs: list[tuple[int, int]], entries: list[tuple[int, int]],
                  max_days: int) -> dict[int, int]:
    """Pair ids of two lists of (day, id), always the nearest days first.

    Among equally near pairs the lowest cost id goes first, then the lowest
    ledger id.  Returns ledger ids by cost id.
    """
    free = defaultdict(list)
    for day, entry in sorted(entries, reverse=True):
        free[day].append(entry)  # the lowest id is the last
    waiting, found = sorted(costs, key=lambda x: x[1]), {}
    for apart in range(max_days + 1):
        left = []
        for day, cost in waiting:
            days = [d for d in {day - apart, day + apart} if free.get(d)]
            if days:
                found[cost] = free[min(days, key=lambda d: free[d][-1])].pop()
            else:
                left.append((day, cost))
        waiting = left
    return found


def _match_near(max_days: int):
    """Match postings of equal account and amount, which arrive sorted by day."""
    def matched(rows: list[list]) -> list[list]:
        first = pd.Timestamp(0).date()
        sides = {COST: [], LEDGER: []}
        for row in rows:
            sides[row[0]].append(((row[5] - first).days, row[1]))
        found = nearest_pairs(sides[COST], sides[LEDGER], max_days)
        back = {entry: cost for cost, entry in found.items()}
        return [[*row[:7], (found if row[0] == COST else back).get(row[1])] for row in rows]

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, waiting = None, []
        for batch in batches:
            names, done = list(batch.columns), []
            for row in batch.astype(object).values.tolist():
                if waiting and (row[2:5] != waiting[-1][2:5] or row[6] != waiting[-1][6]
                                or (row[5] - waiting[-1][5]).days > max_days):
                    done += matched(waiting)
                    waiting = []
                waiting.append(row)
            yield table(done, names)
        if waiting:
            yield table(matched(waiting), names)

    def table(rows: list[list], names: list[str]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=[*names[:7], "other_id"], dtype=object)
        return out.astype({"other_id": "Int64"})
    return match


def variance_postings(txns: DataFrame, ledger_entries: DataFrame, max_days: int = 5) -> DataFrame:
    """Every cost and ledger posting with its ``match``: exact, near, group or open.

    Only postings of one company, batch and account match.  ``exact`` pairs
    share amount and date, ``near`` pairs the amount and lie at most
    ``max_days`` apart, and ``group`` is all that is left of a calendar month
    if both sides have postings and equal sums.  The open cost minus the open
    ledger amounts of an account are its summed variance.

    The near stage sees only postings without a partner on their day, and holds
    those of one account and amount that follow each other within ``max_days``.
    """
    postings = _postings(txns, ledger_entries)
    complete = F.lit(True)
    for column in (*ACCOUNT, "accounting_date"):
        complete = complete & F.col(column).isNotNull()
    columns = ["side", "id", *ACCOUNT, "accounting_date", "amount", "other_id"]
    same_day = stage(_match_same_day(postings.where(complete)).select(columns), "same_day")
    rest = same_day.where("other_id IS NULL").drop("other_id")
    near = stage(rest.repartition(*ACCOUNT, "amount")
                 .sortWithinPartitions(*ACCOUNT, "amount", "accounting_date", "id")
                 .mapInPandas(_match_near(max_days), same_day.schema), "near_days")
    left = near.where("other_id IS NULL").withColumn("month", F.trunc("accounting_date", "month"))
    cost = F.col("side") == COST
    agreed = left.groupBy(*ACCOUNT, "month").agg(
        F.sum(F.when(cost, F.col("amount"))).alias("cost"),
        F.sum(F.when(~cost, F.col("amount"))).alias("ledger")).where("cost = ledger").select(
        *ACCOUNT, "month", F.lit(True).alias("agreed"))
    months = left.join(agreed, [*ACCOUNT, "month"], "left").select(
        *columns, F.when(F.col("agreed"), "group").otherwise("open").alias("match"))
    return (same_day.where("other_id IS NOT NULL").withColumn("match", F.lit("exact"))
            .unionByName(near.where("other_id IS NOT NULL").withColumn("match", F.lit("near")))
            .unionByName(months)
            .unionByName(postings.where(~complete).select(
                "*", F.lit(None).cast("bigint").alias("other_id"), F.lit("open").alias("match")))
            .select(*columns[:-1], "match", "other_id"))


def run_variance_postings(spark: SparkSession, root: str, max_days: int = 5) -> DataFrame:
    return variance_postings(job_cost_transactions(read_table(spark, root, "cost_entries")),
                             read_table(spark, root, "ledger_entries"), max_days)
