"""Parquet tables loaded with the write-audit-publish pattern.

Spark writes each batch to its own folder, the written files are validated against the table
spec, and only then is a small manifest published that lists the table's folders::

    players/batch=plain-00000007-3f9c.../current_season=2021/part-....parquet
    players/_published/00000007.json

A job that fails before publishing the manifest leaves the table unchanged. Data files are never
overwritten, so a load can read the rows that it replaces.
"""

import json
import logging
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from stratafold.files import NO_SUCCESS_FILE_OPTIONS, Folder, StagingFolder
from stratafold.operators.joins import stage_for_join
from stratafold.scratch import scratch_scope
from stratafold.session import get_shuffle_partitions
from stratafold.sources.schemas import to_ddl
from stratafold.tables.buckets import read_bucketed, write_bucketed
from stratafold.tables.spec import TableSpec

logger = logging.getLogger(__name__)

CommitMetadata = Mapping[str, Any]

_BATCH_PREFIX = "batch="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_ERROR_EXAMPLES = 5

# Histories and JSON are mostly text, which even Zstandard level 1 compresses better than Snappy.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class RejectedBatch(ValueError):
    """A batch failed validation against the table spec, and none of it was committed."""


class MissingPeriod(ValueError):
    """An incremental load found that the previous period was never loaded."""


class ChangedPeriod(ValueError):
    """A period was reloaded with different rows, and overwriting it alone would be incorrect."""


class Table:
    """A snapshot of a table as of when it was opened, plus any writes made through this object.

    Writes accept `marks`, small JSON metadata values committed atomically with the data. Loads
    that must not run twice checkpoint their progress there. A table supports one writer at a
    time: committing over another writer's newer version raises `FileExistsError`.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str) -> None:
        self.spark = spark
        self.spec = spec
        self._buckets = get_shuffle_partitions(spark)
        self._published = Folder(spark, f"{path}/_published")
        self.path = self._published.path.rpartition("/")[0]
        manifest_name = self._published.last_name("*.json")
        manifest = (
            json.loads(self._published.read_text(manifest_name))
            if manifest_name
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.marks: CommitMetadata = manifest.get("marks", {})
        self._folders: list[str] = manifest.get("folders", [])

    @property
    def exists(self) -> bool:
        """Whether any version, even an empty one, has been published."""
        return self.version > 0

    @property
    def partitions(self) -> set[str | None]:
        """The values of the non-empty partitions, as strings."""
        return {_parse_partition_value(folder) for folder in self._folders}

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the table. Passing `partitions` prunes the others, skipping their file listing."""
        if self.spec.current is None:
            return self._scan(
                self._folders if partitions is None else self._folders_of(partitions)
            )
        if len({folder.partition("/")[0] for folder in self._folders}) <= 1:
            df = self._scan(self._folders)
        else:
            df = self.spec.conform(self.spec.current(self.revisions(self.partitions)))
        if partitions is None or self.spec.partition_by is None:
            return df
        requested = set(map(_to_optional_str, partitions))
        value = col(self.spec.partition_by).cast("string")
        return df.where(
            value.isin(*requested - {None}) | (value.isNull() & lit(None in requested))
        )

    def revisions(self, partitions: Iterable[Any]) -> DataFrame:
        """Return all rows in `partitions`, including superseded ones, with their `batch`."""
        if folders := self._folders_of(partitions):
            return self._read_files(folders)
        return self._scan([]).withColumn("batch", lit(""))

    def replace(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Overwrite the whole table with `df` and discard earlier commit metadata."""
        self._publish(self._write_checked(df), marks or {})

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Sequence[Any],
        marks: CommitMetadata | None = None,
        bucketed: bool = False,
    ) -> None:
        """Overwrite `partitions` with `df`, leaving the other partitions unchanged.

        Set `bucketed` if `df` comes from a join on the table's bucket columns. Its shuffle
        partitions are then stored as buckets, so the next such join does not reshuffle them.
        """
        added = self._write_checked(df, partitions=partitions, bucketed=bucketed)
        self._swap(self._folders_of(partitions), added, marks)

    def append(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Append `df`, rejecting the whole batch if any of its keys already exists."""
        self._swap([], self._write_checked(df, against_stored=True), marks)

    def upsert(
        self,
        df: DataFrame,
        by: Sequence[str] | None = None,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Upsert `df`, replacing existing rows that match on `by` (default: the primary key).

        Only the partitions present in `df` are scanned and rewritten, so an upsert cannot move a
        row to another partition. The new rows are written first, so they are computed only once
        and the anti join is planned with their actual size.
        """
        by = list(by or self.spec.key)
        added = self._write_checked(df)
        affected_folders = self._folders_of(map(_parse_partition_value, added))
        if affected_folders:
            keys_df = self._scan(added).select(*by)
            if set(by) != set(self.spec.key):
                keys_df = keys_df.distinct()
            with scratch_scope():
                unmatched_df = self._scan(affected_folders).join(
                    stage_for_join(keys_df), by, "left_anti"
                )
                added += self._rewrite(unmatched_df)
        self._swap(affected_folders, added, marks)

    def revise(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Append revisions that supersede existing rows according to the spec's `current` rule.

        Unlike an upsert, this rewrites no existing data, so its cost scales with the batch size.
        Revisions are merged on read until `compact` merges them on disk.
        """
        if self.spec.current is None:
            raise ValueError(f"{self.spec.name} does not take revisions")
        self._swap([], self._write_checked(df), marks)

    def replace_entities(
        self, entities_df: DataFrame, df: DataFrame | None = None
    ) -> None:
        """Delete the rows that match `entities_df` on all its columns, and insert `df` instead.

        Only the partitions that contain a matching row are rewritten.
        """
        join_keys = entities_df.columns
        partition_col = expr(self.spec.partition_by or "NULL").cast("string")
        partitions_df = (
            self.read()
            .join(entities_df, join_keys, "left_semi")
            .select(partition_col)
            .distinct()
        )
        affected_partitions = [value for [value] in partitions_df.collect()]
        added = [] if df is None else self._write_checked(df)
        if affected_partitions:
            added += self._rewrite(
                self.read(affected_partitions).join(entities_df, join_keys, "left_anti")
            )
        self._swap(self._folders_of(affected_partitions), added, None)

    def compact(self) -> None:
        """Rewrite partitions that are fragmented across several batches into full-sized files."""
        batch_counts = Counter(map(_parse_partition_value, self._folders))
        if fragmented := [value for value, count in batch_counts.items() if count > 1]:
            compacted = self._rewrite(self._rebalanced(self.read(fragmented)))
            self._swap(self._folders_of(fragmented), compacted, None)

    def unused_folders(self) -> list[str]:
        """Return superseded or uncommitted paths, for a retention job to delete while idle."""
        batches = Folder(self.spark, self.path).names(_BATCH_PREFIX)
        written = (
            folder for batch in batches for folder in self._folders_in(batch) or [batch]
        )
        return [
            f"{self.path}/{folder}"
            for folder in sorted(set(written) - set(self._folders))
        ]

    def _folders_in(self, batch: str) -> list[str]:
        if self.spec.partition_by is None:
            return [batch]
        names = Folder(self.spark, f"{self.path}/{batch}").names(
            f"{self.spec.partition_by}="
        )
        return [f"{batch}/{name}" for name in names]

    def _folders_of(self, partitions: Iterable[Any]) -> list[str]:
        requested = set(map(_to_optional_str, partitions))
        return [
            folder
            for folder in self._folders
            if _parse_partition_value(folder) in requested
        ]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            null_columns = (f"NULL AS `{name}`" for name in self.spec.columns)
            df = self.spark.range(0).selectExpr(*null_columns).where("false")
        elif len(folders) == 1 and folders[0].startswith(
            self._batch_prefix(bucketed=True)
        ):
            df = read_bucketed(
                self.spark, f"{self.path}/{folders[0]}", self.spec, self._buckets
            )
            df = df.withColumn(
                self.spec.partition_by, lit(_parse_partition_value(folders[0]))
            )
        else:
            df = self._read_files(folders)
        return self.spec.conform(df)

    def _read_files(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.spec.columns)).option(
            "basePath", self.path
        )
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _batch_prefix(self, bucketed: bool) -> str:
        return (
            f"{_BATCH_PREFIX}buckets{self._buckets}-"
            if bucketed
            else f"{_BATCH_PREFIX}plain-"
        )

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        column = self.spec.partition_by
        return df.hint("rebalance", column) if column else df.hint("rebalance")

    @contextmanager
    def _new_batch(self, df: DataFrame, bucketed: bool = False) -> Iterator[list[str]]:
        """Write `df` as a new batch and yield its folders, which are deleted on failure."""
        prefix = f"{self._batch_prefix(bucketed)}{self.version + 1:08d}-"
        batch = StagingFolder(self.spark, self.path, prefix)
        if self.spec.sort_by and not bucketed:
            sort_columns = filter(None, (self.spec.partition_by, *self.spec.sort_by))
            df = df.sortWithinPartitions(*sort_columns)
        try:
            if bucketed:
                write_bucketed(df, batch.path, self.spec, self._buckets)
            else:
                writer = df.write.options(
                    **NO_SUCCESS_FILE_OPTIONS, **_COMPRESSION_OPTIONS
                )
                writer.parquet(batch.path, partitionBy=self.spec.partition_by)
            yield self._folders_in(batch.name)
        except Exception:
            batch.discard()
            raise

    def _rewrite(self, existing_df: DataFrame) -> list[str]:
        with self._new_batch(existing_df) as folders:
            return folders

    def _write_checked(
        self,
        df: DataFrame,
        partitions: Sequence[Any] | None = None,
        against_stored: bool = False,
        bucketed: bool = False,
    ) -> list[str]:
        df = self.spec.conform(df)
        if self.spec.rebalance:
            df = self._rebalanced(df)
        with self._new_batch(df, bucketed) as folders:
            written_partitions = set(map(_parse_partition_value, folders))
            if partitions is not None and (
                unexpected := written_partitions
                - set(map(_to_optional_str, partitions))
            ):
                raise RejectedBatch(
                    f"{self.spec.name}: rows outside the load, in {unexpected}"
                )
            existing_folders = self._folders_of(
                written_partitions if against_stored else ()
            )
            # Bucketed reads work only on a single folder, which is then audited without a shuffle.
            audit_per_folder = bucketed and self.spec.partition_by in self.spec.key
            for folder_group in (
                [[folder] for folder in folders] if audit_per_folder else [folders]
            ):
                self._audit(folder_group, existing_folders, bucketed)
            return folders

    def _audit(
        self, folders: Sequence[str], existing_folders: Sequence[str], bucketed: bool
    ) -> None:
        if not folders or not (self.spec.key or self.spec.labels):
            return
        df = self._scan(folders)
        key_columns = list(self.spec.key)
        if existing_folders and key_columns:
            df = df.unionByName(
                self._scan(existing_folders).join(df, key_columns, "left_semi")
            )
        if not bucketed and not self.spec.may_be_violated(df):
            return
        violations_df = self.spec.violations(df)
        if examples := violations_df.orderBy("problem").take(_MAX_ERROR_EXAMPLES):
            raise RejectedBatch(
                f"{self.spec.name}: {[row.asDict() for row in examples]}"
            )

    def _swap(
        self, removed: Sequence[str], added: Sequence[str], marks: CommitMetadata | None
    ) -> None:
        if removed or added or marks or not self.exists:
            folders = set(self._folders).difference(removed).union(added)
            self._publish(sorted(folders), {**self.marks, **(marks or {})})

    def _publish(self, folders: list[str], marks: CommitMetadata) -> None:
        version = self.version + 1
        manifest = {"version": version, "marks": dict(marks), "folders": folders}
        self._published.create_text(
            f"{version:08d}.json", json.dumps(manifest, indent=1)
        )
        self.version, self.marks, self._folders = version, marks, folders
        logger.info("published version %d of %s", version, self.path)


def _to_optional_str(value: Any) -> str | None:
    return None if value is None else str(value)


def _parse_partition_value(folder: str) -> str | None:
    """Return the value in `batch=.../column=value`, or None if null or unpartitioned."""
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else value
