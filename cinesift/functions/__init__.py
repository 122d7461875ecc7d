"""Column expressions: text splitting, dates, formats, web-log parsing,
JSON envelopes and small numeric helpers.  All are built-in Spark
expressions, so they stay inside whole-stage code generation and work the
same on batch and streaming DataFrames."""
