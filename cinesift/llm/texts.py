"""Helpers for functions that read text from Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa

# White space as Unicode defines it: Python's \s without the four separators
# U+001C to U+001F.  A unit is one run of it and the word that follows.
UNIT = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
_WORD_END = re.compile(r"[\S\x1c-\x1f](?=[^\S\x1c-\x1f])")


def slices(batches: Iterator[pa.RecordBatch], column: int,
           most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``most_bytes`` in each.

    A single longer text comes alone.
    """
    for batch in batches:
        start = held = 0
        for row, size in enumerate(pa.compute.binary_length(batch.column(column)).to_pylist()):
            size = size or 0
            if row > start and held + size > most_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def pieces(text: str, most_chars: int = 1 << 20) -> Iterator[str]:
    """A text in pieces of about ``most_chars``, cut only between a word and
    the white space after it, where byte-level splitting always cuts too."""
    start = 0
    while len(text) - start > most_chars:
        end = _WORD_END.search(text, start + most_chars)
        if not end:
            break
        yield text[start:end.end()]
        start = end.end()
    yield text[start:] if start else text
