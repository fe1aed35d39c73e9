"""Source tables: schemas, loading, staging, sinks and working folders."""

from oncaudit.sources.schemas import DIMENSIONS, SCHEMAS, TABLES
from oncaudit.sources.sinks import report_sink
from oncaudit.sources.staging import release, stage
from oncaudit.sources.tables import (
    SourceSchemaError, Sources, conform, load_sources, read_table,
    scan_sources, sources_from_frames, table_path,
)
from oncaudit.sources.workdir import job_dir, work_dir

__all__ = [
    "DIMENSIONS", "SCHEMAS", "TABLES", "SourceSchemaError", "Sources", "conform",
    "job_dir", "load_sources", "read_table", "release", "report_sink",
    "scan_sources", "sources_from_frames", "stage", "table_path", "work_dir",
]
