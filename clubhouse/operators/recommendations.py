"""Upcoming events to recommend to each current member.

A member's affinity for a topic is 1 for a listed interest plus the share of
their past attendance spent on events of that topic. An upcoming event's
appeal is the historical head count of past events sharing its title or
series (plus one, so new events still rank). The score of an (member,
event) pair is the best affinity x appeal over the topics they share, and
each member gets the k best events they have not already signed up for.

Exact top-k without forming all member-event pairs: because the score is a
maximum over shared topics of (affinity x appeal), a member's k best events
are always among the k most appealing events of each of their topics (any
other event is beaten, for that topic, by k events at least as good). Events
a member already signed up for are excluded, so each topic keeps k + s
events, s being the most of that topic's upcoming events any one member
signed up for; at least k then remain for everyone. Only these short lists
are joined to members, giving a few candidates per member and topic. They are
measured and broadcast when small; otherwise the members of a topic, a third
of all for some, are dealt to several tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.functions.columns import member_key
from clubhouse.operators.reports import distinct_attendance, event_lookup
from clubhouse.operators.sizing import join_side, measure, measured_side, partitions
from clubhouse.operators.topics import catalog_with_keys, event_topic_list, member_interest_list

Tables = Mapping[str, DataFrame]


def member_affinity(db: Tables, as_of: dt.date, catalog: DataFrame) -> DataFrame:
    """(member_id, interest_id, affinity) for current members."""
    current = db["members"].where(F.col("is_current")).select(member_key("member_id").alias("member_id"))
    listed = member_interest_list(db, catalog).select(
        "member_id", "interest_id", F.lit(1.0).alias("w")
    )
    past = event_lookup(db, where=F.col("event_date") <= F.lit(as_of))
    attended = distinct_attendance(db).join(past, "event_id").withColumnRenamed("member_key", "member_id")
    totals = attended.groupBy("member_id").agg(F.count(F.lit(1)).alias("_total"))
    topics = event_topic_list(db, catalog).select("event_id", "interest_id")
    parts = partitions(current)
    by_topic = (
        attended.join(topics, "event_id").repartition(parts, "member_id")
        .groupBy("member_id", "interest_id").agg(F.count(F.lit(1)).alias("_n"))
        .join(totals, "member_id")
        .select("member_id", "interest_id", (F.col("_n") / F.col("_total")).alias("w"))
    )
    return (
        listed.unionByName(by_topic).repartition(parts, "member_id")
        .groupBy("member_id", "interest_id").agg(F.sum("w").alias("affinity"))
        .join(current, "member_id", "left_semi")
    )


def event_appeal(db: Tables, as_of: dt.date) -> DataFrame:
    """(event_id, event_title, event_date, appeal) for events after `as_of`."""
    events = db["club_events"].select(
        "event_id", "event_title", "event_date", F.col("series.series_id").alias("series_id"),
        F.lower(F.trim("event_title")).alias("_title"),
    )
    heads = distinct_attendance(db).groupBy("event_id").agg(F.count(F.lit(1)).alias("_heads"))
    past = events.where(F.col("event_date") <= F.lit(as_of)).join(heads, "event_id")
    by_title = past.groupBy("_title").agg(F.sum("_heads").alias("_t"))
    by_series = past.where(F.col("series_id").isNotNull()).groupBy("series_id").agg(
        F.sum("_heads").alias("_s")
    )
    upcoming = events.where(F.col("event_date") > F.lit(as_of))
    return (
        upcoming.join(by_title, "_title", "left").join(by_series, "series_id", "left")
        .select(
            "event_id", "event_title", "event_date",
            (F.lit(1.0) + F.greatest(F.coalesce("_t", F.lit(0)), F.coalesce("_s", F.lit(0)))).alias("appeal"),
        )
    )


def event_recommendations(db: Tables, as_of: dt.date, k: int = 3) -> DataFrame:
    """Top-k upcoming events per current member: member_id, rank, event, score."""
    catalog = catalog_with_keys(db)
    appeal = measured_side(event_appeal(db, as_of))
    topics = event_topic_list(db, catalog).select("event_id", "interest_id")
    signed_up = distinct_attendance(db).withColumnRenamed("member_key", "member_id")
    # Most upcoming events of a topic that one member already signed up for.
    taken = (
        signed_up.join(appeal.select("event_id"), "event_id")
        .join(topics, "event_id")
        .groupBy("member_id", "interest_id").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("interest_id").agg(F.max("_n").alias("_taken"))
    )
    per_topic = (
        topics.join(appeal, "event_id")
        .join(taken, "interest_id", "left")
        .withColumn(
            "_r",
            F.row_number().over(
                Window.partitionBy("interest_id").orderBy(F.col("appeal").desc(), F.col("event_id"))
            ),
        )
        .where(F.col("_r") <= F.lit(k) + F.coalesce("_taken", F.lit(0)))
        .drop("_r", "_taken")
    )
    candidates = (
        join_side(member_affinity(db, as_of, catalog), *measure(per_topic), "interest_id", "member_id", "inner")
        .select("member_id", "event_id", (F.col("affinity") * F.col("appeal")).alias("score"), F.lit(False).alias("_in"))
    )
    # Sign-ups travel with the candidates, so that one shuffle by member serves all that follows.
    coming = (
        db["member_events"].select(member_key("member_id").alias("member_id"), "event_id")
        .join(appeal.select("event_id"), "event_id", "left_semi")
        .select("member_id", "event_id", F.lit(None).cast("double").alias("score"), F.lit(True).alias("_in"))
    )
    open_events = (
        candidates.unionByName(coming)
        .repartition(partitions(candidates), "member_id")
        .groupBy("member_id", "event_id").agg(F.max("score").alias("score"), F.max("_in").alias("_in"))
        .where(~F.col("_in")).drop("_in")
    )
    ranked = open_events.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("member_id").orderBy(F.col("score").desc(), F.col("event_id"))
        ),
    ).where(F.col("rank") <= k)
    return ranked.join(appeal.select("event_id", "event_title", "event_date"), "event_id").select(
        "member_id", F.col("rank").cast("int").alias("rank"), "event_id", "event_title", "event_date", "score"
    )
