"""Helpers for processing a task's texts and rows in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit

from crewledger.functions import ColumnOrName
from crewledger.tasks import Batches, map_column

Item = TypeVar("Item")


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def map_texts(
    spark: SparkSession,
    text: ColumnOrName,
    func: Callable[[list[bytes]], pa.Array],
    return_type: pa.DataType,
    slice_bytes: int = 2 << 20,
) -> Column:
    """Compute a column by applying ``func`` to whole UTF-8 texts, about ``slice_bytes`` at a time.

    Nulls are passed as empty bytes. Only the text is sent to Python; other columns stay in the JVM.
    """

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = batch_by_size((item.as_py() for item in texts), len, slice_bytes)
        return pa.chunked_array(
            [func(chunk) for chunk in slices], return_type
        ).combine_chunks()

    return map_column(spark, to_utf8_bytes(text), apply_in_slices, return_type)


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Batch items in order, yielding each batch as soon as its total size reaches ``limit``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_fn(item)
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def iter_rows(batches: Batches, at_once: int = 256) -> Iterator[dict]:
    """Yield the rows of each batch as dictionaries, converting ``at_once`` rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            yield from batch.slice(start, at_once).to_pylist()
