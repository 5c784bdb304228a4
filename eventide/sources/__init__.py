"""Readers and writers: event tables, marked event logs, CSV tables, the
broker's record layout, and file sinks."""
