"""Readers and writers: declared-schema table scans and versioned table commits."""

from salesmart.sources.store import TableStore
from salesmart.sources.tables import SCHEMAS, read_table
from salesmart.sources.worksheets import read_worksheet_csv

__all__ = ["SCHEMAS", "TableStore", "read_table", "read_worksheet_csv"]
