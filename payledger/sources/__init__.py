"""Fixed-schema readers for the ledger tables and batch inputs."""

from payledger.sources.layouts import LedgerByTransaction, store_by_payment
from payledger.sources.tables import AppendTarget, SchemaMismatch, TableSource, read_jdbc_table, read_table, scan_with_flags

__all__ = [
    "AppendTarget", "LedgerByTransaction", "SchemaMismatch", "TableSource", "read_jdbc_table", "read_table", "scan_with_flags", "store_by_payment",
]
