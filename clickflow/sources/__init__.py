"""Readers and writers: nested event tables, raw landing JSON, the stored CSV extract,
partitioned sinks and the catalog."""
