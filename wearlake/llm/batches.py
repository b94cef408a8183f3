"""Rows and Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches, one after another."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def packed(found: Iterable[tuple], schema: pa.Schema, most: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Batches of the given rows, each of at most 1,000 rows or about `most` characters of text."""
    held, size = [], 0
    for row in found:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == 1000 or size >= most:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(held: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
