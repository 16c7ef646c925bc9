"""Table storage with declared schemas, key validation and atomic Parquet writes."""

from stratafold.tables.spec import TableSpec
from stratafold.tables.table import ChangedPeriod, MissingPeriod, RejectedBatch, Table
from stratafold.tables.warehouse import Warehouse

__all__ = [
    "ChangedPeriod",
    "MissingPeriod",
    "RejectedBatch",
    "Table",
    "TableSpec",
    "Warehouse",
]
