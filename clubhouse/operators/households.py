"""Households: members linked, directly or through others, by a shared phone
number or mailing address.

This is connected components on the graph member -- contact key. A phone number
shared by a third of all members costs one partial row a task, and no pairs of
members are ever formed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubhouse.functions.columns import member_key
from clubhouse.operators.components import connected_components

Tables = Mapping[str, DataFrame]


def contact_edges(db: Tables) -> DataFrame:
    """(mk, link) for every member's phone number and mailing address key."""
    members = db["members"].select(member_key("member_id").alias("mk"))
    phones = db["member_phone"].select(
        member_key("member_id").alias("mk"),
        F.concat(F.lit("p:"), F.trim("phone_number")).alias("link"),
    ).where(F.col("link").isNotNull())
    addresses = db["addresses"].where(
        F.col("mail_address").isNotNull() & F.col("zip_code").isNotNull()
    ).select(
        member_key("member_id").alias("mk"),
        F.concat(
            F.lit("a:"), F.lower(F.trim("mail_address")), F.lit("|"), F.lower(F.trim("zip_code"))
        ).alias("link"),
    )
    return phones.unionByName(addresses).join(members, "mk", "left_semi").distinct()


def household_labels(edges: DataFrame) -> DataFrame:
    """(mk, label) with label the least mk of the members linked to each other.

    `edges` holds (mk, link); members appear only through their links.
    """
    roots = connected_components(edges.select(F.col("mk").alias("a"), F.col("link").alias("b")))
    members = roots.withColumnRenamed("node", "mk").join(edges.select("mk").distinct(), "mk", "left_semi")
    least = members.groupBy("root").agg(F.min("mk").alias("label"))
    return members.join(least, "root").select("mk", "label")


def contact_households(db: Tables) -> DataFrame:
    """Members in households of two or more, with the household's least id and size."""
    labels = household_labels(contact_edges(db))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (
        labels.join(sizes.where(F.col("size") >= 2), "label")
        .select(F.col("mk").alias("member_id"), F.col("label").alias("household_id"), "size")
    )
