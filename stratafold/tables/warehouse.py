"""A collection of tables under one root folder."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from stratafold.scratch import new_scratch_folder
from stratafold.tables.spec import TableSpec
from stratafold.tables.table import Table


@dataclass(frozen=True)
class Warehouse:
    """The root location for tables and streaming checkpoints.

    With `bucketed`, each incremental snapshot is bucketed so that the next load need not shuffle
    it. This requires permission to create external tables in the session's catalog.
    """

    spark: SparkSession
    path: str
    bucketed: bool = True

    @classmethod
    def scratch(cls, spark: SparkSession, bucketed: bool = False) -> "Warehouse":
        """Create an empty warehouse in shared scratch space. Bucketing only helps later loads."""
        return cls(spark, new_scratch_folder(spark, "warehouse").path, bucketed)

    def table(self, spec: TableSpec) -> Table:
        """Open the latest published version of a table, which may be empty."""
        return Table(self.spark, spec, f"{self.path}/{spec.name}")
