"""Influence of works in the citation graph, where a citation from an influential work weighs more.

Links and works are numbered and stored once, in buckets of the citing work. Every round then shuffles only one partly
summed number for each work that an unsettled one cites, until the remaining error is below a limit that holds for every single work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflat.plans.flat_tables import flat_table
from biblioflat.session import BucketedTables, stored

#: Share of a work's influence that it passes on to the works it cites.
DAMPING = 0.85
#: Largest error of a work's influence, relative to its exact value.
TOLERANCE = 2e-4


def influence(works: DataFrame, references: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """work_id and influence of every distinct id of `works`; all influences sum to 1.

    `references` has the columns work_id and referenced_work_id. Repeated references, self-citations and references to
    other works make no difference. A work without references passes its influence on to all works alike.

    Influences are scaled to a mean of 1 while they are computed. `value` is what a work has passed on so far, and `rest`
    what it has received since. A work passes its rest on only while that is above a limit, so works that have settled
    send nothing. Each work has at least 1 - damping, and if no rest is above `limit`, none is further than
    limit / (1 - damping) of its value from the exact solution. The rounds stop there.
    """
    nodes = stored(works.select("id").distinct().withColumn("node", F.monotonically_increasing_id()), "works")
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").alias("work_id"), F.lit(0.0).alias("influence"))
    links = (references.where("work_id <> referenced_work_id").distinct()
             .join(nodes.select(F.col("id").alias("work_id"), "node"), "work_id")
             .join(nodes.select(F.col("id").alias("referenced_work_id"), F.col("node").alias("cited")), "referenced_work_id"))
    with BucketedTables(works.sparkSession, "node") as tables:
        cites = tables.store(links.groupBy("node").agg(F.collect_list("cited").alias("cites")), "cites")
        n_cites = F.greatest(F.size("cites"), F.lit(0)).alias("n_cites")
        state = tables.store(nodes.join(cites, "node", "left").select(
            "node", n_cites, F.lit(0.0).alias("value"), F.lit(1.0).alias("rest")), "influence")
        limit, largest, start = tolerance * (1 - damping), 1.0, -damping
        idle, due = F.col("n_cites") <= 0, F.abs("rest") > limit
        while largest > limit:
            spread = damping * (state.agg(F.sum(F.when(idle, F.col("rest")))).first()[0] or 0.0) / n
            # Parts are rounded to floats, which take fewer bytes in the shuffle, and summed as doubles.
            passed = (state.where(due).join(cites, "node")
                      .select(F.explode("cites").alias("node"), (F.col("rest") / F.col("n_cites")).cast("float").alias("part"))
                      .groupBy("node").agg(F.sum("part").alias("received")))
            taken = F.when(idle | due, F.col("rest")).otherwise(0.0)
            rest = F.col("rest") - taken + damping * F.coalesce("received", F.lit(0.0)) + F.lit(start + spread)
            state = tables.store(state.join(passed, "node", "left").select(
                "node", "n_cites", (F.col("value") + taken).alias("value"), rest.alias("rest")), "influence")
            largest, start = state.agg(F.max(F.abs("rest"))).first()[0], 0.0
        state = tables.files().select("node", (F.col("value") + F.col("rest")).alias("value"))
    total = state.agg(F.sum("value")).first()[0]
    return nodes.join(state, "node").select(F.col("id").alias("work_id"), (F.col("value") / total).alias("influence"))


def work_influence(spark: SparkSession, root: str) -> DataFrame:
    """Influence of every work of the snapshot, uncited works included."""
    return influence(flat_table(spark, root, "works"), flat_table(spark, root, "works_referenced_works"))
