"""Breadth-first search over members that are connected by a shared group."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stratafold.operators.joins import Links
from stratafold.scratch import stage_with_totals


def shortest_path_lengths(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the `hops` from the nearest source to each reachable `member`, with no depth limit.

    `via` is the member's predecessor: its smallest neighbour that is one hop closer to a source.
    `memberships` must hold distinct, staged rows of `member` and `group`. The search traverses the
    bipartite member-group graph, so member pairs are never generated. A BFS level is adjacent only
    to the levels directly before and after it, so the last two are enough to exclude visited members.
    """
    null_member = lit(None).cast(memberships.schema["member"].dataType)
    initial_frontier = sources.select(
        "member", lit(0).alias("hops"), null_member.alias("via")
    )
    levels = [stage_with_totals(initial_frontier)]
    with Links(memberships, ["member"]) as by_member, Links(
        memberships, ["group"]
    ) as by_group:
        for hops in count(1):
            frontier_memberships = by_member.join(levels[-1].rows.select("member"))
            groups = frontier_memberships.groupBy("group").agg(
                F.min("member").alias("via")
            )
            candidates = by_group.join(groups).selectExpr(
                "member", f"{hops} AS hops", "via"
            )
            for level in levels[-2:]:
                candidates = candidates.union(level.rows)
            distances = (
                candidates.groupBy("member")
                .agg(F.min("hops"), F.min("via"))
                .toDF(*initial_frontier.columns)
            )
            level = stage_with_totals(
                distances.where(f"hops = {hops}"), members="count(*)"
            )
            if not level.totals["members"]:
                break
            levels.append(level)
    reader = memberships.sparkSession.read.schema(levels[0].rows.schema)
    return reader.parquet(*(level.folder.path for level in levels))
