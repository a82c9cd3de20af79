"""Readers and writers: landed tables, landing-folder triage, workbooks, sinks."""
