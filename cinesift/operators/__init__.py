"""Relational building blocks: deduplication, keyed aggregates, top-k,
lookups, pair similarity, graph search, models, stores and record logs."""
