"""Test connected components by edge contraction against a reference implementation."""

from itertools import combinations, pairwise
from random import Random

import pytest

from stratafold.llm import components
from stratafold.llm.components import find_connected_components
from tests.llm.support import reference_components
from tests.support import make_df, rows_of

EDGES_SCHEMA = "src bigint, dst bigint"


@pytest.mark.parametrize("run_length", [1000, 12])
def test_components_are_independent_of_run_length(spark, run_length):
    rng = Random(0)
    edges = [(rng.randrange(-20, 40), rng.randrange(-20, 40)) for _ in range(35)]
    edges += [*pairwise(range(100, 120)), *pairwise(rng.sample(range(200, 240), 40))]
    edges += [*combinations(range(300, 307), 2), (2**63 - 1, -(2**63)), (500, 500)]
    edges += [(dst, src) for src, dst in edges[:10]]
    result_df = find_connected_components(
        make_df(spark, EDGES_SCHEMA, edges), run_length
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(rows_of(result_df)) == sorted(expected.items())


def test_high_degree_node_edges_are_spread_across_partitions(spark, monkeypatch):
    max_partition_sizes = []

    def spy_contract(
        edges_df, *args, original_contract=components._contracted, **options
    ):
        sizes_df = (
            edges_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        max_partition_sizes.append(max(size for _, size in sizes_df.collect()))
        return original_contract(edges_df, *args, **options)

    monkeypatch.setattr(components, "_contracted", spy_contract)
    result_df = find_connected_components(
        spark.range(90_000).selectExpr("7 AS src", "id AS dst")
    )
    assert rows_of(result_df.groupBy("component_id").count()) == [(0, 90_000)]
    assert max_partition_sizes[0] < 60_000 and max(max_partition_sizes[1:]) < 10


def test_empty_input_returns_no_components(spark):
    result_df = find_connected_components(make_df(spark, EDGES_SCHEMA, []))
    assert (result_df.columns, result_df.count()) == (["id", "component_id"], 0)
