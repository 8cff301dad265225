"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubhouse.sources.club import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b, of one type); root is the least node of its component.

    In each round every node draws a number from its name and the round, and
    points to the neighbour with the least one, or to itself. Pointers are
    followed twice, and the links redrawn between the nodes pointed to. As the
    numbers change with the round, no order of names is slow: on average, fewer
    than half of the nodes with links still have some after a round. Each round
    is written to the checkpoint folder, which cuts the plan and survives lost
    executors. A node with many links costs one partial row a task.
    """
    spark, folder = links.sparkSession, scratch_path(links.sparkSession, "components")

    def written(frame: DataFrame, name: str) -> DataFrame:
        # a table, as a checkpointed frame hands on its constraints, which double with every join
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    # written before anything else, as whatever finds the links would run again for each use of them
    links = written(links.select("a", "b").distinct(), "links-0")
    nodes = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node"))).distinct()
    labels = written(nodes.withColumn("root", F.col("node")), "labels-0")
    links = links.where(F.col("a") != F.col("b"))
    number = 0
    while not links.isEmpty():
        number += 1
        drawn = lambda c: F.struct(F.xxhash64(F.lit(number), c).alias("draw"), F.col(c).alias("node"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy("a").agg(F.min(drawn("b")).alias("least"))
        step = step.select(F.col("a").alias("from"), F.least(drawn("a"), "least")["node"].alias("to"))
        step = written(step, f"least-{number}")
        for _ in range(2):
            ahead = step.select(F.col("from").alias("to"), F.col("to").alias("next"))
            step = step.join(ahead, "to").select("from", F.col("next").alias("to"))
        step = written(step, f"step-{number}")
        to = lambda column: step.select(F.col("from").alias(column), F.col("to").alias(f"{column}_to"))
        drawn_anew = (
            links.join(to("a"), "a").join(to("b"), "b")
            .select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
            .where(F.col("a") != F.col("b")).distinct()
        )
        links = written(drawn_anew, f"links-{number}")
        led = labels.join(to("root"), "root", "left").select("node", F.coalesce("root_to", "root").alias("root"))
        labels = written(led, f"labels-{number}")
    least = labels.groupBy("root").agg(F.min("node").alias("least"))
    return labels.join(least, "root").select("node", F.col("least").alias("root"))
