"""Readers and writers: declared-schema table scans, JSON logs, profile stores."""
