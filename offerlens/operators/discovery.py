"""Reachability over the stored link graph of listing pages.

The crawler followed pagination links from search seeds. Over stored pages the same question is a
breadth-first search: start from the seeds that have a stored page, follow edges to stored listings, and
stop at a depth limit, if there is one. Each round is one join of the frontier with the edges and one anti
join with the listings visited so far. Only the new frontier is written in a round; now and then the
visited listings are written together, so that plans stay short. Cycles end because a visited listing is
never expanded again.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.session import cut_lineage

ROUNDS_TOGETHER = 10


def reachable_listings(seeds: DataFrame, stored: DataFrame, edges: DataFrame,
                       max_depth: int | None = None) -> DataFrame:
    """``site, curl, depth`` of stored listings reachable from ``seeds``, in at most ``max_depth`` steps if given.

    ``seeds`` and ``stored`` hold ``site, curl``; ``edges`` hold ``site, curl, dst``. ``depth`` is the
    smallest number of steps. The edges are written once, so no round recomputes how they were derived
    (typically a parse of the listing pages).
    """
    stored = cut_lineage(stored.select("site", "curl").distinct())
    edges = cut_lineage(edges.select("site", "curl", "dst").distinct().join(
        stored.withColumnRenamed("curl", "dst"), ["site", "dst"], "left_semi"))
    frontier = visited = cut_lineage(seeds.join(stored, ["site", "curl"], "left_semi").select("site", "curl").distinct()
                                     .withColumn("depth", F.lit(0)))
    for depth in count(1) if max_depth is None else range(1, max_depth + 1):
        frontier = cut_lineage(frontier.select("site", "curl").join(edges, ["site", "curl"])
                               .select("site", F.col("dst").alias("curl")).distinct()
                               .join(visited.select("site", "curl"), ["site", "curl"], "left_anti")
                               .withColumn("depth", F.lit(depth)))
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier)
        if depth % ROUNDS_TOGETHER == 0:
            visited = cut_lineage(visited)
    return visited
