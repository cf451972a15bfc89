"""Approximate operators against exact answers: bucket sizes, order, and distinct-count error."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marthouse.operators import approx_quantile_score
from marthouse.plans import transactions as TX
from marthouse.sources.tables import read_table


def test_approximate_quintiles_are_monotone_and_balanced(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 300), i) for i in range(20000)]
    df = spark.createDataFrame(rows, "v int, k int")
    scored = approx_quantile_score(df, "v", "k", 5, accuracy=200)
    got = sorted(((r["v"], r["k"], r["score"]) for r in scored.collect()))
    scores = [s for _, _, s in got]
    assert scores == sorted(scores)  # monotone in (value, key)
    sizes = [scores.count(b) for b in range(1, 6)]
    assert all(abs(n - 4000) <= 400 for n in sizes), sizes


def test_approximate_active_accounts_close_to_exact(spark, small_dir):
    tx = read_table(spark, small_dir, "transactions")
    approx = {(r["date_update"], r["currency_from"]): r["accounts_estimate"]
              for r in TX.active_accounts_approx(tx).collect()}
    exact = {(r["d"], r["c"]): r["n"] for r in TX.metric_rows(tx).groupBy(
        F.to_date("transaction_dt").alias("d"), F.col("currency_code").alias("c"))
        .agg(F.count_distinct("account_number_from").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= max(2, 0.05 * exact[k]) for k in exact)
