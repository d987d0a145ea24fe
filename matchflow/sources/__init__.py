"""Readers and writers: landed feeds, staged extracts, CSV staging and warehouse tables."""

from matchflow.sources.tables import load_table, shared_dir

__all__ = ["load_table", "shared_dir"]
