"""Connected components of accounts linked by shared keys.

Links come from keys several accounts hold (a token, an address, a session
they signed in from). A key with many holders is never expanded into all
pairs: every holder links to the key's lowest id, a star with one edge per
holder. Components then follow by joining stars, in few rounds however long
the chains are. Each round's links are written to the run's folder, which
cuts the lineage and tells the planner how large they are.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import new_run_folder


def star_edges(holders: DataFrame, key: str, node: str = "id") -> DataFrame:
    """Edges (src, dst) from each holder of a key to the key's lowest holder."""
    h = holders.select(F.col(key).alias("_key"), F.col(node).alias("_node")).filter(
        F.col("_key").isNotNull() & F.col("_node").isNotNull()
    )
    lowest = h.groupBy("_key").agg(F.min("_node").alias("_root"))
    return (
        h.join(lowest, "_key")
        .filter(F.col("_node") != F.col("_root"))
        .select(F.col("_node").alias("src"), F.col("_root").alias("dst"))
    )


def _all_stars(links: DataFrame) -> bool:
    """Whether every node links to one other node, which links to none."""
    ends = links.select(F.col("src").alias("id"), F.lit(2).alias("_end")).unionByName(links.select(F.col("dst").alias("id"), F.lit(1).alias("_end")))
    # A node may be the end of many links or the start of one.
    return ends.groupBy("id").agg(F.max("_end").alias("_end"), F.count("*").alias("_n")).filter("_end = 2 and _n > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, group_id) for every node on an edge; group_id is the lowest id.

    Each round links every node's larger neighbours to the smallest one
    around, then does the same with its smaller neighbours. Both keep the
    groups as they are and shorten all paths at once, so a chain needs rounds
    in proportion to the logarithm of its length. The loop ends when each
    node links to the lowest id of its group and nothing else.
    """
    spark, folder = edges.sparkSession, new_run_folder(edges.sparkSession, "components")
    stored = count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(stored)}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    def star(both: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Each node's neighbours, with the lowest id among node and neighbours."""
        lowest = both.groupBy("src").agg(F.least(F.min("dst"), F.min("src")).alias("_low"))
        return both.join(lowest, "src"), lowest

    loops = edges.filter(F.col("src") == F.col("dst")).select(F.col("src").alias("id")).distinct()
    links = edges.filter(F.col("src") != F.col("dst")).select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    links = store(links.distinct())
    while not _all_stars(links):
        near, _ = star(links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))))
        large = store(near.filter("dst > src").select(F.col("dst").alias("src"), F.col("_low").alias("dst")).distinct())
        near, lowest = star(large)
        small = near.filter(F.col("dst") != F.col("_low")).select(F.col("dst").alias("src"), F.col("_low").alias("dst"))
        links = store(small.unionByName(lowest.withColumnRenamed("_low", "dst")).distinct())
    labels = links.select(F.col("src").alias("id"), F.col("dst").alias("group_id"))
    heads = links.select(F.col("dst").alias("id")).unionByName(loops).distinct()
    alone = heads.join(labels, "id", "left_anti")
    return labels.unionByName(alone.withColumn("group_id", F.col("id")))


def component_sizes(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "group_id").select("id", "group_id", "group_size")
