"""The topic catalogue, built from what members and events actually typed.

There is no topic table in the raw data: members list interests and events
list topics as free text, with case and spacing variants. The catalogue
merges spellings that differ only in case and spacing, keeps the most common
spelling, and numbers topics in name order. The member and event topic lists
then resolve raw text to catalogue ids.

Scale: exploding the lists is linear; the per-topic aggregation combines
map-side, so a topic held by a third of all members costs one partial row
per task. The catalogue is as large as the number of distinct topics; it is
materialised, counted, and broadcast to the joins that resolve raw topics
when it fits the broadcast threshold, so a hot topic never meets a shuffle
join. The event-topic list is measured the same way before it meets
attendance.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubhouse.functions import sql as q
from clubhouse.functions.columns import member_key, topic_key, topic_spelling
from clubhouse.operators.identity import number_rows
from clubhouse.operators.sizing import measured_side
from clubhouse.sources.club import checkpoint_root

Tables = Mapping[str, DataFrame]


def raw_topics(db: Tables) -> DataFrame:
    """Every typed topic element, from member interests and event topics."""
    m = db["members"].select(F.explode("interests").alias("raw"))
    e = db["club_events"].select(F.explode("topics").alias("raw"))
    return m.unionByName(e)


def catalog_with_keys(db: Tables) -> DataFrame:
    """Catalogue rows (interest_id, interest, topic) where topic is the match key."""
    spelled = raw_topics(db).select(topic_spelling("raw").alias("spelling")).where(
        F.length("spelling") > 0
    )
    counts = spelled.groupBy("spelling").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(F.lower("spelling").alias("topic")).agg(
        F.min_by("spelling", F.struct(-F.col("n"), F.col("spelling"))).alias("interest")
    )
    return measured_side(
        number_rows(best, ["topic"], name="interest_id").select("interest_id", "interest", "topic")
    )


def interest_catalog(db: Tables) -> DataFrame:
    """Topic catalogue: ids 1.. in lower-cased name order, most common spelling."""
    return catalog_with_keys(db).select("interest_id", "interest")


_SPELLED = f"""
spelled AS (
  SELECT {q.topic_spelling('raw')} AS spelling FROM (
    SELECT unnest(interests) AS raw FROM members
    UNION ALL SELECT unnest(topics) AS raw FROM club_events)
  WHERE length({q.topic_spelling('raw')}) > 0),
counts AS (SELECT spelling, count(*) AS n FROM spelled GROUP BY spelling),
best AS (SELECT lower(spelling) AS topic, arg_min(spelling, (-n, spelling)) AS interest
         FROM counts GROUP BY 1),
catalog AS (SELECT row_number() OVER (ORDER BY topic) AS interest_id, interest, topic FROM best)
"""

INTEREST_CATALOG_SQL = f"""
WITH {_SPELLED}
SELECT interest_id, interest FROM catalog
"""


def member_interest_list(db: Tables, catalog: DataFrame | None = None) -> DataFrame:
    """Distinct (member, topic) pairs resolved to the catalogue."""
    catalog = catalog if catalog is not None else catalog_with_keys(db)
    picks = db["members"].select(
        member_key("member_id").alias("member_id"), F.explode("interests").alias("raw")
    ).select("member_id", topic_key("raw").alias("topic"))
    return picks.join(catalog, "topic").select("member_id", "interest_id", "interest").distinct()


MEMBER_INTEREST_LIST_SQL = f"""
WITH {_SPELLED},
picks AS (SELECT {q.mkey('member_id')} AS member_id, lower({q.topic_spelling('raw')}) AS topic
          FROM (SELECT member_id, unnest(interests) AS raw FROM members))
SELECT DISTINCT p.member_id, c.interest_id, c.interest
FROM picks p JOIN catalog c ON c.topic = p.topic
"""


def event_topic_list(db: Tables, catalog: DataFrame | None = None) -> DataFrame:
    """Distinct (event, topic) pairs resolved to the catalogue."""
    catalog = catalog if catalog is not None else catalog_with_keys(db)
    picks = db["club_events"].select("event_id", F.explode("topics").alias("raw")).select(
        "event_id", topic_key("raw").alias("topic")
    )
    return picks.join(catalog, "topic").select("event_id", "interest_id", "interest").distinct()


EVENT_TOPIC_LIST_SQL = f"""
WITH {_SPELLED},
picks AS (SELECT event_id, lower({q.topic_spelling('raw')}) AS topic
          FROM (SELECT event_id, unnest(topics) AS raw FROM club_events))
SELECT DISTINCT p.event_id, c.interest_id, c.interest
FROM picks p JOIN catalog c ON c.topic = p.topic
"""


def attendance_by_topic(db: Tables) -> DataFrame:
    """Per topic: events naming it and distinct members attending any of them."""
    topics = event_topic_list(db)
    events = topics.groupBy("interest_id", "interest").agg(
        F.count_distinct("event_id").alias("events")
    )
    seen = db["member_events"].select(member_key("member_id").alias("mk"), "event_id")
    # Events x topics is small next to attendance: measured, and broadcast when it fits.
    attendees = (
        seen.join(measured_side(topics.select("interest_id", "event_id")), "event_id")
        .groupBy("interest_id")
        .agg(F.count_distinct("mk").alias("attendees"))
    )
    return events.join(attendees, "interest_id", "left").select(
        "interest_id", "interest", "events", F.coalesce("attendees", F.lit(0)).alias("attendees")
    )


ATTENDANCE_BY_TOPIC_SQL = f"""
WITH {_SPELLED},
picks AS (SELECT DISTINCT event_id, lower({q.topic_spelling('raw')}) AS topic
          FROM (SELECT event_id, unnest(topics) AS raw FROM club_events)),
et AS (SELECT DISTINCT p.event_id, c.interest_id, c.interest
       FROM picks p JOIN catalog c ON c.topic = p.topic)
SELECT et.interest_id, et.interest, count(DISTINCT et.event_id) AS events,
       count(DISTINCT {q.mkey('a.member_id')}) AS attendees
FROM et LEFT JOIN member_events a ON a.event_id = et.event_id
GROUP BY et.interest_id, et.interest
"""


def topic_affinity(db: Tables) -> DataFrame:
    """Pairs of topics with a common audience, and how much more they share than chance would give.

    Members who attended the same set of topics are counted together first, so
    pairs are formed once per distinct set and not once per member.
    """
    catalog = catalog_with_keys(db)
    events = measured_side(event_topic_list(db, catalog).select("interest_id", "event_id"))
    checkpoint_root(catalog.sparkSession)
    audiences = (
        db["member_events"].select(member_key("member_id").alias("mk"), "event_id").dropna()
        .join(events, "event_id")
        .groupBy("mk").agg(F.sort_array(F.collect_set("interest_id")).alias("ids"))
        .groupBy("ids").agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    single = audiences.select(F.explode("ids").alias("id"), "ids", "n")
    pairs = (
        single.select(F.col("id").alias("a"), F.explode(F.filter("ids", lambda x: x > F.col("id"))).alias("b"), "n")
        .groupBy("a", "b").agg(F.sum("n").alias("common"))
    )
    sizes = single.groupBy("id").agg(F.sum("n").alias("attendees"))
    named = catalog.select(F.col("interest_id").alias("id"), "interest").join(sizes, "id")
    side = lambda x: named.select(
        F.col("id").alias(x), F.col("interest").alias(f"interest_{x}"), F.col("attendees").alias(f"attendees_{x}")
    )
    everyone = audiences.agg(F.sum("n")).scalar()
    chance = F.col("attendees_a").cast("double") * F.col("attendees_b")
    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        F.col("a").alias("interest_id_a"), "interest_a", F.col("b").alias("interest_id_b"), "interest_b",
        "common", "attendees_a", "attendees_b", (F.col("common") * everyone / chance).alias("lift"),
    )


TOPIC_AFFINITY_SQL = f"""
WITH {_SPELLED},
seen AS (SELECT DISTINCT {q.mkey('a.member_id')} AS mk, c.interest_id, c.interest
         FROM (SELECT event_id, unnest(topics) AS raw FROM club_events) e
         JOIN catalog c ON c.topic = lower({q.topic_spelling('e.raw')})
         JOIN member_events a ON a.event_id = e.event_id WHERE a.member_id IS NOT NULL),
sizes AS (SELECT interest_id, count(*) AS attendees FROM seen GROUP BY 1)
SELECT a.interest_id AS interest_id_a, a.interest AS interest_a, b.interest_id AS interest_id_b,
       b.interest AS interest_b, count(*) AS common, any_value(x.attendees) AS attendees_a,
       any_value(y.attendees) AS attendees_b,
       count(*) * (SELECT count(DISTINCT mk) FROM seen) / (any_value(x.attendees) * any_value(y.attendees)) AS lift
FROM seen a JOIN seen b ON a.mk = b.mk AND a.interest_id < b.interest_id
JOIN sizes x ON x.interest_id = a.interest_id JOIN sizes y ON y.interest_id = b.interest_id
GROUP BY 1, 2, 3, 4
"""


def check_unique_interests(db: Tables) -> DataFrame:
    """Topics typed in several spellings that a unique-name rule would merge."""
    raw = raw_topics(db).where(F.col("raw").isNotNull())
    return (
        raw.groupBy(F.lower(F.trim("raw")).alias("topic"))
        .agg(F.count_distinct("raw").alias("spellings"))
        .where(F.col("spellings") > 1)
    )


CHECK_UNIQUE_INTERESTS_SQL = """
SELECT lower(trim(raw)) AS topic, count(DISTINCT raw) AS spellings
FROM (SELECT unnest(interests) AS raw FROM members
      UNION ALL SELECT unnest(topics) AS raw FROM club_events)
WHERE raw IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT raw) > 1
"""
