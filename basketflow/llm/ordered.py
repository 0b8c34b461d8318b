"""Conversations as runs of ordered rows, read as a stream.

A checksum over a conversation needs its turns one after the other. Each
conversation therefore lies in one partition in order, and a task reads it
batch by batch. It holds one batch at a time, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD_CHARS = 64


def turn_order(turn: str = "turn", role: str = "role", text: str = "text") -> list[Column]:
    """Rows by turn, null first; rows of one turn by role, the first characters of the text and its hash."""
    return [F.col(turn).asc_nulls_first(), F.col(role), F.substring(text, 1, HEAD_CHARS), F.xxhash64(text)]


def runs(batch: pa.RecordBatch) -> Iterator[tuple[object, int, int]]:
    """Key, first row and last row + 1 of each run of rows with the same first column."""
    start = 0
    for key, rows in groupby(batch.column(0).to_pylist()):
        stop = start + sum(1 for _ in rows)
        yield key, start, stop
        start = stop


def digest_runs(rows: DataFrame, texts: list[str], sums: list[str]) -> DataFrame:
    """For each value of the first column: the SHA-256 of each of ``texts`` and the total of each of ``sums`` over its rows.

    Rows of a value must follow each other in one partition. A null text adds
    nothing. Digests are lower-case hex and keep their column's name.
    """
    key = rows.columns[0]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, hashes, totals = None, None, None
        for batch in batches:
            done = []
            columns = [batch.column(i + 1).cast(pa.large_binary()) for i in range(len(texts))]
            numbers = [batch.column(i + 1 + len(texts)).to_pylist() for i in range(len(sums))]
            for value, start, stop in runs(batch):
                if hashes is None or value != current:
                    if hashes is not None:
                        done.append((current, *(h.hexdigest() for h in hashes), *totals))
                    current, hashes, totals = value, [hashlib.sha256() for _ in texts], [0] * len(sums)
                for column, running in zip(columns, hashes):
                    running.update(content(column, start, stop))
                totals = [total + sum(own[start:stop]) for total, own in zip(totals, numbers)]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
        if hashes is not None:
            last = (current, *(h.hexdigest() for h in hashes), *totals)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, last))], schema)

    arrow_key = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[rows.schema[key].dataType.simpleString()]
    schema = pa.schema([(key, arrow_key), *((name, pa.string()) for name in texts), *((name, pa.int64()) for name in sums)])
    fields = [f"`{key}` {rows.schema[key].dataType.simpleString()}", *(f"{name} string" for name in texts), *(f"{name} bigint" for name in sums)]
    return rows.select(key, *texts, *sums).mapInArrow(digest, ", ".join(fields))


def content(column: pa.Array, start: int, stop: int) -> memoryview | bytes:
    """The bytes of rows ``start`` to ``stop`` of a binary column, one after the other."""
    part = column[start:stop].fill_null(b"")
    offsets = memoryview(part.buffers()[1]).cast("q")[part.offset : part.offset + len(part) + 1]
    return memoryview(part.buffers()[2] or b"")[offsets[0] : offsets[-1]]
