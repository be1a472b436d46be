"""Readers and writers: warehouse tables, raw pipeline lines and TSV files."""

from viroscope.sources.tables import (
    RawRuns,
    Warehouse,
    read_raw,
    read_table,
    read_warehouse,
    write_warehouse,
)
