"""JSON serialization of vertex and edge properties."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, struct, to_json

from stratafold.sources.schemas import to_ddl


def to_properties(columns: Iterable[str]) -> Column:
    """Serialize `columns` to a JSON object, keeping the null fields that Spark omits by default."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"}).alias("properties")


def from_properties(schema: Mapping[str, str]) -> Column:
    """Parse the `properties` column into a struct with `schema`; missing fields are null."""
    return from_json("properties", to_ddl(schema))
