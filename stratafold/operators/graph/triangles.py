"""Exact triangle counts by degree ordering (Suri and Vassilvitskii, WWW 2011)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from stratafold.operators.joins import with_group_totals
from stratafold.operators.unions import union_all
from stratafold.scratch import stage


def count_triangles(
    vertices: DataFrame, edges: DataFrame, dense_groups: DataFrame | None = None
) -> DataFrame:
    """Return the `degree` and number of `triangles` for each vertex `id`.

    `edges` has each undirected edge once, as `src` and `dst`. `dense_groups` defines implicit edges
    that are too numerous to materialize. It assigns each `id` to at most one dense group (`crowd`)
    and a `part` within it. Each group is a complete multipartite graph: any two of its members are
    adjacent unless they are in the same part.
    """
    partial_counts = [vertices.selectExpr("id", "0L AS degree", "0L AS triangles")]
    if dense_groups is None:
        edges = stage(edges)
    else:
        edges = stage(_filter_explicit_edges(edges, dense_groups))
        partial_counts += [
            _count_triangles_with_one_implicit_edge(edges),
            _count_dense_group_triangles(edges, dense_groups),
        ]
    by_vertex = union_all([*partial_counts, _count_explicit_triangles(edges)]).groupBy(
        "id"
    )
    return by_vertex.agg(
        F.sum("degree").alias("degree"), F.sum("triangles").alias("triangles")
    )


def _count_explicit_triangles(edges: DataFrame) -> DataFrame:
    """Count degrees and triangles using only the explicit edges.

    Each edge is oriented towards its higher-degree endpoint, so high-degree vertices have short
    adjacency lists and no list is longer than sqrt(2 * edge count). Each triangle is then found
    exactly once, by intersecting the adjacency lists of an edge's endpoints.
    """
    endpoints = edges.selectExpr("explode(array(src, dst)) AS id")
    degrees = stage(endpoints.groupBy("id").agg(count("*").alias("degree")))
    src_ranks_lower = "(src_degree, src) < (dst_degree, dst)"
    adjacency_lists = stage(
        edges.join(degrees.toDF("src", "src_degree"), "src")
        .join(degrees.toDF("dst", "dst_degree"), "dst")
        .groupBy(expr(f"if({src_ranks_lower}, src, dst) AS low"))
        .agg(expr(f"collect_list(if({src_ranks_lower}, dst, src)) AS above_low"))
    )
    triangle_counts = (
        adjacency_lists.selectExpr("*", "explode(above_low) AS middle")
        .join(adjacency_lists.toDF("middle", "above_middle"), "middle")
        .selectExpr("low", "middle", "array_intersect(above_low, above_middle) AS tops")
        .selectExpr(
            "size(tops) AS found",
            "posexplode(array(low, middle) || tops) AS (place, id)",
        )
        .selectExpr("id", "0L AS degree", "if(place < 2, found, 1) AS triangles")
    )
    return triangle_counts.union(degrees.selectExpr("id", "degree", "0 AS triangles"))


def _filter_explicit_edges(edges: DataFrame, dense_groups: DataFrame) -> DataFrame:
    """Return the edges not implied by a dense group, with each endpoint's group and part."""
    memberships = dense_groups.select("id", struct("crowd", "part"))
    for endpoint in ("src", "dst"):
        edges = edges.join(
            memberships.toDF(endpoint, f"{endpoint}_in"), endpoint, "left"
        )
    return edges.where(
        "(src_in.crowd = dst_in.crowd AND src_in.part != dst_in.part) IS NOT TRUE"
    )


def _count_triangles_with_one_implicit_edge(edges: DataFrame) -> DataFrame:
    """Count triangles whose apex has explicit edges into two different parts of a dense group."""
    both_directions = "stack(2, src, dst, dst_in, dst, src, src_in) AS (apex, id, seat)"
    apex_edges = (
        edges.selectExpr(both_directions)
        .where("seat IS NOT NULL")
        .select("apex", "id", "seat.*")
    )
    apex_edges = with_group_totals(
        stage(apex_edges),
        {
            ("apex", "crowd"): ["count(*) AS in_crowd"],
            ("apex", "crowd", "part"): ["count(*) AS in_part"],
        },
    ).selectExpr("apex", "id", "0L AS degree", "in_crowd - in_part AS triangles")
    by_apex = apex_edges.groupBy(col("apex").alias("id"), "degree")
    return apex_edges.drop("apex").union(by_apex.agg(expr("sum(triangles) DIV 2")))


def _count_dense_group_triangles(
    edges: DataFrame, dense_groups: DataFrame
) -> DataFrame:
    """Count each vertex's implicit edges and its triangles with at least two implicit edges.

    The third edge is either implicit too, or an `inner` edge: an explicit edge within one part.
    """
    inner_endpoints = edges.where("src_in = dst_in").selectExpr(
        "explode(array(src, dst)) AS id"
    )
    inner_degrees = inner_endpoints.groupBy("id").agg(count("*").alias("inner"))
    members = stage(dense_groups.join(inner_degrees, "id", "left").fillna({"inner": 0}))
    part_aggs = ["count(*) AS part_size", "sum(inner) AS part_inner"]
    group_aggs = [
        "count(*) AS size",
        "sum(part_size) AS squares",
        "sum(inner) AS crowd_inner",
    ]
    members = stage(with_group_totals(members, {("crowd", "part"): part_aggs}))
    members = with_group_totals(members, {("crowd",): group_aggs})

    across_parts = "(degree * degree - (squares - part_size * part_size)) DIV 2"
    inside_other_parts = "(crowd_inner - part_inner) DIV 2"
    return members.selectExpr("*", "size - part_size AS degree").selectExpr(
        "id",
        "degree",
        f"{across_parts} + {inside_other_parts} + inner * degree AS triangles",
    )
