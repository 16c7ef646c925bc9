"""Daily HyperLogLog sketches for estimating distinct visitors across any days and hosts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
)

from stratafold.models import traffic
from stratafold.tables import Table, TableSpec, Warehouse

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

VISITOR_SKETCHES = TableSpec(
    name="host_visitor_sketches",
    columns={
        "host": "string",
        "day": "date",
        "month": "date",
        "hits": "bigint",
        "visitors": "binary",
    },
    key=("host", "day"),
    partition_by="month",
)


def load_sketches(warehouse: Warehouse, events: DataFrame) -> Table:
    """Upsert one sketch per host and day. `events` must contain all hits for the days it covers."""
    grouped = traffic.hits(events, "host", "user_id").groupBy("host", "day")
    sketches = grouped.agg(
        count("*").alias("hits"),
        hll_sketch_agg("user_id", SKETCH_BITS).alias("visitors"),
    )
    table = warehouse.table(VISITOR_SKETCHES)
    table.upsert(sketches.withColumn("month", trunc("day", "month")))
    return table


def rollup_visitors(sketches: DataFrame) -> DataFrame:
    """Return exact hits and approximate distinct visitors by host-month, host, month and overall."""
    return (
        sketches.cube("host", "month")
        .agg(
            expr(
                "decode(grouping_id(), 0, 'host_month', 1, 'host', 2, 'month', 'all') AS level"
            ),
            F.sum("hits").alias("hits"),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("approx_visitors"),
        )
        .select("level", "host", "month", "hits", "approx_visitors")
    )
