"""Table specifications: schema, constraints and storage layout."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, rank, when, xxhash64


@dataclass(frozen=True)
class TableSpec:
    """The schema, constraints and storage layout of a table.

    Attributes:
        name: The table's folder name in the warehouse.
        columns: Mapping of column name to SQL type, in schema order.
        key: The primary key columns (non-null and jointly unique); empty for a keyless log table.
        partition_by: The partition column, by which rows are stored, read and overwritten.
        labels: The allowed values of each enum column.
        rebalance: Whether to rebalance before writing. The shuffle pays off when a batch spans
            so many partitions that every task would write a small file to each.
        bucket_by: The join keys on which each load joins the previous load's partition.
        sort_by: The sort order within each file, which lets lookups skip most row groups.
        current: For a merge-on-read table, the function that selects the current rows from all
            revisions. Its input includes a `batch` column, which increases with each write.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    partition_by: str | None = None
    labels: Mapping[str, Sequence[str]] = field(default_factory=dict)
    rebalance: bool = False
    bucket_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    current: Callable[[DataFrame], DataFrame] | None = None

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns by name and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {sql_type}) AS `{name}`"
                for name, sql_type in self.columns.items()
            )
        )

    def violations(self, df: DataFrame) -> DataFrame:
        """One row per key that is null, repeated or carries an unknown label, with its `problem`.

        Only the key and label columns are read, and copies are counted before the shuffle.
        """
        problem_sql = f"""
            CASE WHEN {self._null_key} THEN 'null key'
                 WHEN {'count(*) > 1' if self.key else 'false'} THEN 'repeated key'
                 WHEN bool_or({self._unknown_label}) THEN 'unknown label'
            END AS problem"""
        return df.groupBy(*self.key).agg(expr(problem_sql)).where("problem IS NOT NULL")

    def may_be_violated(self, df: DataFrame) -> bool:
        """Return False only if `df` has no `violations`. Groups by key hash, not the full key."""
        if not self.key:
            return True
        is_invalid = expr(f"{self._null_key} OR {self._unknown_label}")
        key_hash = when(is_invalid, None).otherwise(xxhash64(*self.key)).alias("digest")
        candidates_df = (
            df.groupBy(key_hash).count().where("digest IS NULL OR count > 1")
        )
        return candidates_df.count() > 0

    @property
    def _null_key(self) -> str:
        return " OR ".join(f"`{name}` IS NULL" for name in self.key) or "false"

    @property
    def _unknown_label(self) -> str:
        conditions = (
            f"`{name}` NOT IN ({', '.join(map(repr, allowed))})"
            for name, allowed in self.labels.items()
        )
        return " OR ".join(conditions) or "false"


def latest_batch_by(*columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps only the latest batch's rows for each group of `columns`."""

    def keep_latest_batch(revisions_df: DataFrame) -> DataFrame:
        batch_rank = rank().over(Window.partitionBy(*columns).orderBy(desc("batch")))
        return (
            revisions_df.withColumn("_age", batch_rank).where("_age = 1").drop("_age")
        )

    return keep_latest_batch
