"""Dimensional and fact modelling on Apache Spark."""

from stratafold.session import build_session
from stratafold.sources import Sources
from stratafold.tables import RejectedBatch, Table, TableSpec, Warehouse

__all__ = [
    "RejectedBatch",
    "Sources",
    "Table",
    "TableSpec",
    "Warehouse",
    "build_session",
]
