"""Closing jobs, ledger variances and the unposted-cost stream on landed tables."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyline.plans import (
    ledger, variances,
)
from tallyline.plans.costs import job_cost_transactions
from tallyline.sources.tables import read_table
from tallyline.streaming import unposted_cost
from tallyline.testing import difference, normalise, run_sql


def test_open_postings_add_up_to_the_variance(spark, root):
    rows = variances.run_variance_postings(spark, root).collect()
    assert max(Counter((x["side"], x["id"]) for x in rows).values()) == 1
    partner = {(x["side"], x["id"]): x["other_id"] for x in rows}
    other = {"cost": "ledger", "ledger": "cost"}
    assert all(partner[other[side], to] == i for (side, i), to in partner.items() if to is not None)
    left, wanted = defaultdict(Decimal), defaultdict(Decimal)
    for x in rows:
        if x["match"] == "open":
            left[x["dbid"], x["batch"], x["account"]] += x["amount"] * (
                1 if x["side"] == "cost" else -1)
    for x in ledger.run_ledger_reconciliation(spark, root).collect():
        key = [x[f"{k}_jc"] if x[f"{k}_jc"] is not None else x[f"{k}_gl"]
               for k in ("dbid", "batch", "account")]
        wanted[tuple(key)] += x["variance"]
    assert {k: v for k, v in left.items() if v} == {k: v for k, v in wanted.items() if v}


def test_unposted_cost_survives_stops_and_any_order(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    names = ("payable_headers", "payable_lines")
    for name in names:
        read_table(spark, root, name).orderBy(F.xxhash64("invoiceid", "valid_from")).repartition(
            6).write.parquet(os.path.join(scratch, "all", name))
        os.makedirs(os.path.join(scratch, name))
    files = [(name, f) for name in names for f in os.listdir(os.path.join(scratch, "all", name))
             if f.endswith(".parquet")]
    out = os.path.join(scratch, "out")
    # Lines come before their headers, and the job stops after each part.
    for part in (files[6:10], files[:3], files[10:] + files[3:6], []):
        for name, f in part:
            os.link(os.path.join(scratch, "all", name, f), os.path.join(scratch, name, f))
        unposted_cost.run_unposted_stream(
            spark, *[os.path.join(scratch, name) for name in names], out,
            os.path.join(scratch, "checkpoint"), files_per_batch=2)
    totals = spark.read.parquet(os.path.join(out, "totals"))
    _, wanted = run_sql(root, unposted_cost.UNPOSTED_COST_SQL)
    assert normalise(totals.collect()) == normalise(wanted)
