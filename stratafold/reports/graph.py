"""Reports on the vertex and edge tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc_nulls_first, expr

from stratafold.operators.graph.elements import parse_properties


def best_points_by_name(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the maximum `pts` on outgoing edges per player name, descending with nulls first.

    Edges are pre-aggregated to one row per subject, so high-degree vertices do not skew the join.
    """
    max_points = (
        parse_properties(edges, {"pts": "int"})
        .groupBy(expr("subject_identifier AS identifier"), expr("subject_type AS type"))
        .agg(F.max("pts").alias("pts"))
    )
    return (
        parse_properties(vertices, {"player_name": "string"})
        .join(max_points, ["identifier", "type"])
        .groupBy("player_name")
        .agg(F.max("pts").alias("max_pts"))
        .orderBy(desc_nulls_first("max_pts"), "player_name")
    )


def find_integrity_violations(
    vertices: DataFrame, edges: DataFrame, vertex_types: Sequence[str]
) -> DataFrame:
    """Find dangling edge targets and vertices with no incoming edges among `vertex_types`."""
    targets = edges.selectExpr("object_identifier", "object_type", "true")
    violation_expr = """
        CASE WHEN bool_and(is_edge) THEN 'missing_vertex'
             WHEN NOT bool_or(is_edge) THEN 'no_edges'
        END AS problem"""
    return (
        vertices.selectExpr("identifier", "type", "false AS is_edge")
        .union(targets)
        .where(col("type").isin(*vertex_types))
        .groupBy("identifier", "type")
        .agg(expr(violation_expr), count_if("is_edge").alias("edge_count"))
        .where("problem IS NOT NULL")
    )
