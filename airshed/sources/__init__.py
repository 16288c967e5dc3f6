"""Readers and writers: landed tables, staging files, lake, warehouse, topic and job state."""
