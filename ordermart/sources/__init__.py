"""Readers and writers: vendor files, the raw log, warehouse tables and CSV."""
