"""Finding the keys that are too frequent for one task, and salting only those."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, explode, lit, pmod, sequence, when, xxhash64

from stratafold.session import get_shuffle_partitions

SALT_COLUMN = "_lane"

# Limits on the number of salted keys and on the tasks that each is spread over. A key beyond
# the first limit holds under a thousandth of the rows and is simply joined without salt.
MAX_HOT_KEYS = 1000
MAX_SALT_BUCKETS = 2048


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table that hold more rows than an average shuffle partition.

    They are known by their hashes, so keys of any type and number work alike, null included.
    A cold key with the same hash is salted needlessly, which changes no result.
    """

    keys: Sequence[str]
    hashes: Sequence[int]
    lanes: int

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Count the keys of `rows`, which should be stored: this is a job of its own."""
        partitions = get_shuffle_partitions(rows.sparkSession)
        counts = rows.select(xxhash64(*keys).alias("hash")).rollup("hash").count()
        top = dict(
            counts.orderBy(desc("count")).take(min(partitions, MAX_HOT_KEYS) + 1)
        )
        total = top.pop(None, 0)
        hashes = [
            key for key, count in top.items() if count > max(1, total / partitions)
        ]
        return cls(keys, hashes, min(4 * partitions, MAX_SALT_BUCKETS))

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def is_hot(self) -> Column:
        """Whether a row's key is one of these."""
        return xxhash64(*self.keys).isin(*self.hashes)

    @property
    def join_keys(self) -> list[str]:
        """The columns on which spread rows meet replicated ones."""
        return [*self.keys, SALT_COLUMN] if self else list(self.keys)

    def spread(self, rows: DataFrame, by: Column) -> DataFrame:
        """Deal the hot rows out to lanes. `by` must give the same value when a task is retried."""
        if not self:
            return rows
        return rows.withColumn(
            SALT_COLUMN, when(self.is_hot, pmod(by, self.lanes)).otherwise(0)
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Copy the other side's rows of the hot keys into every lane."""
        if not self:
            return rows
        last_lane = when(self.is_hot, self.lanes - 1).otherwise(0).cast("bigint")
        return rows.withColumn(SALT_COLUMN, explode(sequence(lit(0), last_lane)))
