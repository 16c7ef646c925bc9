"""Track which games or files were ingested into a table whose rows do not record their source."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stratafold.tables.spec import TableSpec
from stratafold.tables.table import CommitMetadata, Table


@dataclass(frozen=True)
class IngestionLedger:
    """Track the values of `column` that a table has ingested, in a small side table.

    Each entry is written just before its data, tagged with the table's next version. It takes
    effect only once the table commits that version in its metadata (`marks`), so a failure
    between the two writes neither skips nor duplicates data.
    """

    name: str
    column: str
    kind: str

    def unseen(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows of `df` that `table` has not ingested yet."""
        ingested_df = self._entries(table).read(table.marks.get(self.name, []))
        return df.join(
            ingested_df, df[self.column] == ingested_df[self.column], "left_anti"
        )

    def add(self, table: Table, df: DataFrame) -> CommitMetadata:
        """Record `df` and return the commit metadata that the table's next write must include."""
        (version,) = self.restart(table, df)[self.name]
        return {self.name: [*table.marks.get(self.name, []), version]}

    def restart(self, table: Table, df: DataFrame) -> CommitMetadata:
        """Like `add`, but for a write that overwrites all previously ingested data."""
        version = table.version + 1
        entries_df = (
            df.select(self.column).distinct().withColumn("version", lit(version))
        )
        self._entries(table).replace_partitions(entries_df, [version])
        return {self.name: [version]}

    def _entries(self, table: Table) -> Table:
        columns = {self.column: self.kind, "version": "int"}
        spec = TableSpec(
            f"{table.spec.name}.{self.name}", columns, partition_by="version"
        )
        return Table(table.spark, spec, f"{table.path}/{self.name}")
