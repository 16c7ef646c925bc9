"""Bucketed Parquet folders, which Spark can join and group by bucket columns without a shuffle.

Spark only tracks bucketing metadata in its catalog, so each read or write registers a temporary
external table. Dropping that table does not delete the data files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stratafold.sources.schemas import to_ddl
from stratafold.tables.spec import TableSpec


def write_bucketed(df: DataFrame, path: str, spec: TableSpec, num_buckets: int) -> None:
    """Write `df` to a new bucketed folder. Each task writes one file per bucket it has rows for."""
    writer = df.write.partitionBy(spec.partition_by).bucketBy(
        num_buckets, *spec.bucket_by
    )
    if spec.sort_by:
        writer = writer.sortBy(*spec.sort_by)
    with _temporary_catalog_table(df.sparkSession) as name:
        writer.saveAsTable(name, format="parquet", path=path)


def read_bucketed(
    spark: SparkSession, path: str, spec: TableSpec, num_buckets: int
) -> DataFrame:
    """Read one partition folder written by `write_bucketed`, without the partition column."""
    columns = {
        name: data_type
        for name, data_type in spec.columns.items()
        if name != spec.partition_by
    }
    bucket_clause = (
        f"CLUSTERED BY ({', '.join(spec.bucket_by)}) INTO {num_buckets} BUCKETS"
    )
    with _temporary_catalog_table(spark) as name:
        create_sql = f"CREATE TABLE {name} ({to_ddl(columns)}) USING parquet {bucket_clause} LOCATION :path"
        spark.sql(create_sql, args={"path": path})
        return spark.table(name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    name = f"stratafold_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
