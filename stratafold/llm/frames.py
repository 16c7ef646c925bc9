"""DataFrame helpers shared by several operators."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from stratafold.scratch import new_scratch_folder, scratch_scope, stage_with_totals

# With a few numeric columns, this many rows make a broadcast hash table of about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class Counted:
    """A DataFrame staged in the shared scratch folder, with the row count taken during the write."""

    rows: DataFrame
    count: int

    @classmethod
    def stage(cls, rows: DataFrame) -> "Counted":
        """Stage `rows` and record the row count."""
        staged = stage_with_totals(rows, total="count(*)")
        return cls(staged.rows, staged.totals["total"])

    def for_join(self, *columns: str) -> DataFrame:
        """Select the given id or numeric columns, with a broadcast hint if the row count is small."""
        projected = self.rows.select(*columns)
        return broadcast(projected) if self.count <= MAX_BROADCAST_ROWS else projected


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a size.

    By default a batch holds 10,000 texts, and both the JVM and Python buffer several times its size.
    Plans are evaluated lazily, so the setting is left in place on the session.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def stage_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Write the result of `job` to the shared scratch folder and delete its intermediate data."""
    folder = new_scratch_folder(spark, "result")
    with scratch_scope():
        result = job()
        result.write.parquet(folder.path)
    return spark.read.schema(result.schema).parquet(folder.path)


def deduplicate_by_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Keep the greatest row for each id, by struct ordering, and drop rows with a null id.

    The duplicate check shuffles only the ids, since there are usually no duplicates.
    """
    rows = rows.where(col(id_column).isNotNull())
    if rows.groupBy(col(id_column).alias("id")).count().where("count > 1").count() == 0:
        return rows
    keyed_rows = rows.select(col(id_column).alias("id"), struct("*").alias("row"))
    return keyed_rows.groupBy("id").agg(F.max("row").alias("row")).select("row.*")


def exclude_ids(rows: DataFrame, excluded: DataFrame, id_column: str) -> DataFrame:
    """Anti-join `rows` against the ids in `excluded`, preserving column order."""
    ids = Counted.stage(excluded.select(id_column)).for_join(id_column)
    return rows.join(ids, rows[id_column] == ids[id_column], "left_anti")
