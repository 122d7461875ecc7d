"""Scans of text layouts, stores and sinks.  Every scan declares its schema;
none is inferred."""
