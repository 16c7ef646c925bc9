"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from stratafold.operators.joins import with_group_totals
from stratafold.scratch import StagedResult, stage, stage_with_totals


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with its `component_id` (the component's minimum `id`) and `component_size`.

    `edges` has `src` and `dst`, in either direction. Each iteration contracts every vertex into
    the vertex with the lowest hash among itself and its neighbours. The graph shrinks by a constant
    factor on average, so even a long chain needs only O(log n) iterations. Every join in the loop
    is between materialized tables, so adaptive query execution (AQE) can handle the skew caused
    by high-degree vertices.
    """
    labels = vertices.selectExpr("id", "id AS label")
    graph, iteration = _canonicalize_edges(edges), 0
    while graph.totals["edges"]:
        representatives = stage(_select_representatives(graph.rows, seed=iteration))
        labels = _map_to_representatives(labels, "label", representatives)
        contracted = _canonicalize_edges(
            _map_to_representatives(
                _map_to_representatives(graph.rows, "src", representatives),
                "dst",
                representatives,
            )
        )
        graph.folder.discard()
        graph, iteration = contracted, iteration + 1

    aggregations = {
        ("label",): ["min(id) AS component_id", "count(*) AS component_size"]
    }
    return with_group_totals(stage(labels), aggregations).drop("label")


def _canonicalize_edges(edges: DataFrame) -> StagedResult:
    ordered = edges.selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
    return stage_with_totals(ordered.where("src != dst").distinct(), edges="count(*)")


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    candidate_expr = (
        f"if(xxhash64({seed}, src) < xxhash64({seed}, dst), src, dst) AS candidate"
    )
    return (
        edges.selectExpr("explode(array(src, dst)) AS follower", candidate_expr)
        .groupBy("follower")
        .agg(expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS leader"))
    )


def _map_to_representatives(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    joined = df.join(
        representatives.withColumnRenamed("follower", column), column, "left"
    )
    return joined.withColumn(column, coalesce("leader", column)).drop("leader")
