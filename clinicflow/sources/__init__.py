"""Typed table reading and validated bulk loads."""

from clinicflow.sources.tables import HospitalData, read_table, table_path

__all__ = ["HospitalData", "read_table", "table_path"]
