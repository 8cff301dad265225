"""Approximate answers in one pass with bounded memory.

- Distinct attendees per month: HyperLogLog++ (`approx_count_distinct`),
  merged across tasks; relative error set to 1%.
- Charge quantiles per month: Spark's mergeable quantile summary
  (`percentile_approx`) with accuracy 10,000, i.e. rank error 0.01%.
- Heavy accounts: a Misra-Gries summary per partition (vectorised with
  pandas over Arrow batches), merged by adding counters. Each summary keeps
  at most k = ceil(2/phi) counters; the merged counts never exceed the true
  counts and fall short by at most N/(k+1) <= phi/2 * N, so reporting every
  estimate >= phi/2 * N returns all accounts with share >= phi and none
  below phi/2. Only k counters per task are shuffled, whatever the number
  of distinct accounts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubhouse.functions.columns import member_key, month_start
from clubhouse.operators.reports import event_lookup
from clubhouse.sources.club import checkpoint_root

Tables = Mapping[str, DataFrame]


def approx_attendees_by_month(db: Tables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct attendees per month of known events' dates."""
    events = event_lookup(db, "event_date").select("event_id", month_start("event_date").alias("month"))
    seen = db["member_events"].select("event_id", member_key("member_id").alias("mk"))
    return seen.join(events, "event_id").groupBy("month").agg(
        F.approx_count_distinct("mk", rsd).alias("attendees")
    )


def approx_charge_quantiles(db: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of successful charge amounts per month."""
    ok = (
        db["account_charges"].where(F.col("success"))
        .select("charge_id", "charge_date", "charge_total")
        .dropDuplicates(["charge_id"])
    )
    pct = F.percentile_approx("charge_total", [0.5, 0.9, 0.99], accuracy)
    money = "decimal(19,4)"
    return (
        ok.groupBy(month_start("charge_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("charges"), pct.alias("_p"))
        .select(
            "month", "charges",
            F.col("_p")[0].cast(money).alias("p50"),
            F.col("_p")[1].cast(money).alias("p90"),
            F.col("_p")[2].cast(money).alias("p99"),
        )
    )


def _misra_gries(k: int):
    """Per-partition Misra-Gries summary over Arrow batches of `key`."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            counters = counters.add(batch["key"].value_counts(), fill_value=0)
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"key": counters.index.astype(object), "n": counters.values.astype("int64")})
        total = pd.DataFrame({"key": [None], "n": [rows]})
        yield pd.concat([out, total], ignore_index=True)

    return summarise


def approx_heavy_accounts(db: Tables, phi: float = 0.01) -> DataFrame:
    """Accounts carrying at least `phi` of all charge rows, found in one pass."""
    if not 0 < phi <= 1:
        raise ValueError(f"phi must lie in (0, 1], not {phi}")
    k = math.ceil(2 / phi)
    keys = db["account_charges"].select(F.rtrim("account_identification").alias("key"))
    summaries = keys.mapInPandas(_misra_gries(k), "key string, n long")
    checkpoint_root(db["account_charges"].sparkSession)
    merged = summaries.groupBy("key").agg(F.sum("n").alias("n")).checkpoint()
    total = merged.where(F.col("key").isNull()).select("n").first()
    rows = int(total["n"]) if total and total["n"] is not None else 0
    return merged.where(
        F.col("key").isNotNull() & (F.col("n") >= F.lit(phi / 2 * rows))
    ).select(F.col("key").alias("account_identification"), F.col("n").alias("attempts"))
