"""Membership over time, from the log of members joining, lapsing and rejoining."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.functions import sql as q
from clubhouse.functions.columns import fill_months, in_codes, is_code, member_key, month_start


def membership_history(log: DataFrame) -> DataFrame:
    """The periods during which each member belonged to the club.

    Joining starts a period if none is open, and lapsing ends the open one.
    Other entries, and those without a member or date, change nothing. `ended` is null
    while a period is open.
    """
    opens = F.when(in_codes("change", ("joined", "rejoined")), True).when(is_code("change", "lapsed"), False)
    entries = log.select(
        member_key("member_id").alias("member_id"), "changed_on", "change_id", opens.alias("opens")
    ).dropna(subset=["member_id", "changed_on", "opens"])
    order = Window.partitionBy("member_id").orderBy("changed_on", "change_id")
    turns = entries.withColumn("open", F.lag("opens", 1, False).over(order)).where(F.col("opens") != F.col("open"))
    return (
        turns.withColumn("turn", F.row_number().over(order))
        .withColumn("ended", F.lead("changed_on").over(order))
        .where("opens")
        .select("member_id", F.expr("int((turn + 1) div 2)").alias("period"), F.col("changed_on").alias("started"), "ended")
    )


_HISTORY = f"""
entries AS (
  SELECT {q.mkey('member_id')} AS member_id, changed_on, change_id, {q.code('change')} <> 'lapsed' AS opens
  FROM membership_changes
  WHERE {q.code('change')} IN ('joined', 'rejoined', 'lapsed') AND member_id IS NOT NULL AND changed_on IS NOT NULL),
turns AS (
  SELECT * FROM entries
  QUALIFY opens <> lag(opens, 1, false) OVER (PARTITION BY member_id ORDER BY changed_on, change_id)),
history AS (
  SELECT member_id, opens, changed_on AS started,
         CAST(sum(CAST(opens AS INTEGER)) OVER w AS INTEGER) AS period, lead(changed_on) OVER w AS ended
  FROM turns WINDOW w AS (PARTITION BY member_id ORDER BY changed_on, change_id ROWS UNBOUNDED PRECEDING))
"""

MEMBERSHIP_HISTORY_SQL = f"WITH {_HISTORY} SELECT member_id, period, started, ended FROM history WHERE opens"


def monthly_churn(log: DataFrame) -> DataFrame:
    """Members at the start and end of each month, who came and went in between, and the share that lapsed."""
    periods = membership_history(log)
    first = F.col("period") == 1
    count = lambda flag: F.count(F.when(flag, 1))
    # one row per period and side, so that the log is read once
    sides = periods.select("period", F.posexplode(F.array("started", "ended")).alias("side", "day")).dropna()
    starts = F.col("side") == 0
    changes = sides.groupBy(month_start("day").alias("month")).agg(
        count(starts & first).alias("joined"), count(starts & ~first).alias("returned"), count(~starts).alias("lapsed")
    )
    # from here on there is one row a month, so a single-partition window stays small
    filled = fill_months(changes)
    net = F.col("joined") + F.col("returned") - F.col("lapsed")
    closing = F.sum(net).over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return filled.withColumn("closing", closing).withColumn("opening", F.col("closing") - net).select(
        "month", "opening", "joined", "returned", "lapsed", "closing",
        F.expr("try_divide(double(lapsed), opening)").alias("churn_rate"),
    )


MONTHLY_CHURN_SQL = f"""
WITH {_HISTORY},
sides AS (
  SELECT {q.month_start('started')} AS month, period = 1 AS joined, period > 1 AS returned, false AS lapsed
  FROM history WHERE opens
  UNION ALL
  SELECT {q.month_start('ended')}, false, false, true FROM history WHERE opens AND ended IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM sides),
counts AS (
  SELECT m.month, count(*) FILTER (joined) AS joined, count(*) FILTER (returned) AS returned,
         count(*) FILTER (lapsed) AS lapsed
  FROM months m LEFT JOIN sides s ON s.month = m.month GROUP BY m.month),
running AS (SELECT *, CAST(sum(joined + returned - lapsed) OVER (ORDER BY month) AS BIGINT) AS closing FROM counts)
SELECT month, closing - joined - returned + lapsed AS opening, joined, returned, lapsed, closing,
       lapsed / nullif(closing - joined - returned + lapsed, 0) AS churn_rate
FROM running
"""


def membership_survival(log: DataFrame, members: DataFrame) -> DataFrame:
    """The share of memberships of each plan that lasts longer than a number of days (Kaplan-Meier estimate).

    A membership that still runs counts as at risk up to the last day of the log.
    There is a row for each plan and length at which a membership ended.
    """
    plans = members.groupBy(member_key("member_id").alias("member_id")).agg(F.min("subscription_level").alias("subscription_level"))
    last_day = F.lit(log.agg(F.max("changed_on")).first()[0]).cast("date")
    lengths = (
        membership_history(log).join(plans, "member_id")
        .groupBy("subscription_level", F.datediff(F.coalesce("ended", last_day), "started").alias("days"))
        .agg(F.count(F.lit(1)).alias("_periods"), F.count("ended").alias("lapsed"))
    )
    # from here on there is one row for each plan and number of days
    by_length = Window.partitionBy("subscription_level").orderBy("days")
    longer = Window.partitionBy("subscription_level").orderBy(F.desc("days"))
    at_risk = lengths.withColumn("at_risk", F.sum("_periods").over(longer)).where(F.col("lapsed") > 0)
    return at_risk.select(
        "subscription_level", "days", "at_risk", "lapsed",
        F.product(1 - F.col("lapsed") / F.col("at_risk")).over(by_length).alias("staying"),
    )


MEMBERSHIP_SURVIVAL_SQL = f"""
WITH {_HISTORY},
plans AS (SELECT {q.mkey('member_id')} AS member_id, min(subscription_level) AS level FROM members GROUP BY 1),
periods AS (
  SELECT level, ended IS NOT NULL AS over,
         coalesce(ended, (SELECT max(changed_on) FROM membership_changes)) - started AS days
  FROM history JOIN plans USING (member_id) WHERE opens),
ends AS (SELECT level, days, count(*) AS lapsed FROM periods WHERE over GROUP BY 1, 2),
risks AS (
  SELECT e.level, e.days, e.lapsed, count(*) AS at_risk
  FROM ends e JOIN periods p ON p.level = e.level AND p.days >= e.days GROUP BY 1, 2, 3)
SELECT level AS subscription_level, CAST(days AS INTEGER) AS days, at_risk, lapsed,
       product(1 - lapsed / at_risk) OVER (PARTITION BY level ORDER BY days) AS staying
FROM risks
"""
