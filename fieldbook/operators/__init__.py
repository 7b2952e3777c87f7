"""Reusable DataFrame operators: sinks, catalog tables, key merges and top-k."""

from fieldbook.operators.catalog import as_view, list_columns, save_table
from fieldbook.operators.merge import latest_per_key, read_latest, upsert
from fieldbook.operators.sinks import Target, export, write
from fieldbook.operators.topk import top_k, top_k_per_group

__all__ = [
    "Target",
    "as_view",
    "export",
    "latest_per_key",
    "list_columns",
    "read_latest",
    "save_table",
    "top_k",
    "top_k_per_group",
    "upsert",
    "write",
]
