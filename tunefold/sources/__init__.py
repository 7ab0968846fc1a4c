"""Readers and writers: stored tables, landed responses, archive text, warehouse tables."""
