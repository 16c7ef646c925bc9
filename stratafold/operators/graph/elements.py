"""Conversion between rows and typed vertices and edges with JSON properties."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stratafold.functions.properties import from_properties, to_properties


@dataclass(frozen=True)
class VertexSchema:
    """A vertex type and the SQL types of its properties."""

    label: str
    properties: Mapping[str, str]

    def pack(self, df: DataFrame, id_col: str) -> DataFrame:
        """Convert each row to a vertex, reading each property from the column of the same name."""
        return df.select(
            col(id_col).cast("string").alias("identifier"),
            lit(self.label).alias("type"),
            to_properties(self.properties),
        )


@dataclass(frozen=True)
class EdgeSchema:
    """The subject and object vertex types of an edge, and the SQL types of its properties."""

    subject: VertexSchema
    object: VertexSchema
    properties: Mapping[str, str]

    def pack(self, df: DataFrame, subject_id_col: str, object_id_col: str) -> DataFrame:
        """Convert each row to an edge, reading its type from the `edge_type` column."""
        return df.select(
            col(subject_id_col).cast("string").alias("subject_identifier"),
            lit(self.subject.label).alias("subject_type"),
            col(object_id_col).cast("string").alias("object_identifier"),
            lit(self.object.label).alias("object_type"),
            "edge_type",
            to_properties(self.properties),
        )


def parse_properties(elements: DataFrame, properties: Mapping[str, str]) -> DataFrame:
    """Replace the JSON column of vertices or edges with the given `properties` as typed columns."""
    parsed = elements.withColumn("properties", from_properties(properties))
    return parsed.select("*", "properties.*").drop("properties")
