"""Readers, declared schemas and the stage-table workspace."""

from riskpath.sources.tables import (
    DIMENSION_TABLES,
    ENROLMENT,
    PRESENTATION,
    SCHEMAS,
    TABLE_NAMES,
    RawTables,
    load_tables,
    read_table,
)
from riskpath.sources.workspace import Workspace, checkpoint_root

__all__ = [
    "DIMENSION_TABLES",
    "ENROLMENT",
    "PRESENTATION",
    "SCHEMAS",
    "TABLE_NAMES",
    "RawTables",
    "Workspace",
    "checkpoint_root",
    "load_tables",
    "read_table",
]
