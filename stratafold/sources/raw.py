"""Reading and schema validation for raw Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stratafold.sources.schemas import SCHEMAS, to_ddl


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a raw table or has the wrong type."""


@dataclass(frozen=True)
class Sources:
    """Raw tables stored as `<path>/<name>.parquet`, each a file or a folder of files."""

    spark: SparkSession
    path: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, avoiding schema inference from Parquet footers."""
        return self.spark.read.schema(to_ddl(SCHEMAS[name])).parquet(
            self._location(name)
        )

    def check(self, name: str) -> None:
        """Validate the stored schema, since `read` silently fills missing columns with nulls."""
        actual_types = dict(self.spark.read.parquet(self._location(name)).dtypes)
        mismatches = [
            f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in SCHEMAS[name].items()
            if actual_types.get(column) != expected_type
        ]
        if mismatches:
            raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")

    def _location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"
