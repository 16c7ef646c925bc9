"""Materialized intermediate results that survive executor loss.

Results are written as Parquet to the shared folder configured in `spark.checkpoint.dir`.
This truncates lineage and provides accurate size statistics, so Spark's own broadcast threshold
determines whether a later join can broadcast them.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from stratafold.files import NO_SUCCESS_FILE_OPTIONS, StagingFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[StagingFolder]] = ContextVar("made_in_scope")


@cache
def _local_temp_folder() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="stratafold-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file://{_local_temp_folder().name}"


def new_scratch_folder(spark: SparkSession, label: str) -> StagingFolder:
    """Allocate a unique scratch folder under the shared folder."""
    folder = StagingFolder(spark, get_shared_folder(spark), f"{label}-")
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this block on exit. Consume staged results before then."""
    created_folders: list[StagingFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.discard()


class StagedResult(NamedTuple):
    """A DataFrame read back from the shared folder, with the metrics observed during the write."""

    rows: DataFrame
    totals: dict[str, Any]
    folder: StagingFolder


def stage_with_totals(rows: DataFrame, /, **aggregates: str) -> StagedResult:
    """Materialize `rows` and evaluate the SQL `aggregates` over them in the same job."""
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "stage")
    observation = Observation()
    if aggregates:
        columns = [
            expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
        ]
        rows = rows.observe(observation, *columns)
    rows.write.options(**NO_SUCCESS_FILE_OPTIONS).parquet(folder.path)
    totals = observation.get if aggregates else {}
    return StagedResult(
        spark.read.schema(rows.schema).parquet(folder.path), totals, folder
    )


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` so that downstream plans do not recompute them."""
    return stage_with_totals(rows).rows
