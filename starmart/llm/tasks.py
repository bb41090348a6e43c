"""Running array code in Spark tasks, on slices of bounded size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from starmart.llm.arrays import run_start_mask, slice_by_weight

Columns = Mapping[str, np.ndarray | pa.Array | Sequence]

# Array code makes temporaries of many times its input. At this size they stay in the CPU's cache.
SLICE_BYTES = 1 << 19


def with_computed_columns(
    rows: DataFrame,
    value: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` derives from slices of ``value``.

    They replace columns of the same name. All other columns stay in the JVM, and a value is never
    cut: one that exceeds ``slice_bytes`` is a slice of its own.
    """
    _configure_worker_imports(rows.sparkSession)
    fields = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def annotations(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _reuse_freed_memory()
        for values in batches:
            for part in slice_by_weight(_estimate_byte_sizes(values), slice_bytes):
                yield _to_record_batch(
                    compute(values[part]), arrow_schema
                ).to_struct_array()

    # Spark would run a deterministic function a second time for a filter on its result.
    function = F.arrow_udf(annotations, fields).asNondeterministic()
    result = unique_column_name(rows, "annotation")
    unpacked = {name: F.col(result)[name] for name in fields.names}
    return rows.withColumn(result, function(value)).withColumns(unpacked).drop(result)


def map_batches(
    rows: DataFrame,
    compute: Callable[..., Iterable[Columns]],
    schema: str,
    *arguments: object,
) -> DataFrame:
    """Replace each partition by what ``compute(batches, *arguments)`` yields."""
    _configure_worker_imports(rows.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _reuse_freed_memory()
        for columns in compute(batches, *arguments):
            yield _to_record_batch(columns, arrow_schema)

    run.__name__ = compute.__name__
    return rows.mapInArrow(run, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds at most ``slice_bytes``, or one value."""
    for batch in batches:
        for part in slice_by_weight(_estimate_byte_sizes(batch[column]), slice_bytes):
            yield batch[part]


def colocate_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Bring the rows of each key next to each other, for ``whole_groups`` or ``each_group``."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Recut ``grouped`` batches so that no group spans two. Callers bound the size of a group."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_start = group_offsets(batch, *keys)[-2]
        continues = held and all(held[-1][key][-1] == batch[key][-1] for key in keys)
        if not continues and (held or last_start):
            yield pa.concat_batches([*held, batch[:last_start]])
            held = []
        held.append(batch[last_start:])
    if held:
        yield pa.concat_batches(held)


def iter_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """The groups of ``grouped`` batches one by one, without a round trip to the JVM for each."""
    for batch in rebatch_by_group(batches, *keys):
        for start, stop in pairwise(group_offsets(batch, *keys).tolist()):
            yield batch[start:stop]


def group_offsets(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    """Where each run of equal numeric keys starts, followed by the number of rows."""
    return np.append(
        np.flatnonzero(run_start_mask(*to_numpy_columns(batch, *keys))), len(batch)
    )


def to_numpy_columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Columns without nulls as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column has it."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def _reuse_freed_memory() -> None:
    """Let each slice's temporaries take the pages of the last one's, instead of faulting in new.

    Once glibc has freed a block of just under 32 MB, it serves smaller ones from its heap and keeps
    up to twice that much free: see the dynamic threshold in mallopt(3). The block is never touched.
    """
    np.empty(31 << 20, np.uint8)


def _estimate_byte_sizes(values: pa.Array) -> np.ndarray:
    """Roughly the bytes that each value takes."""
    if pa.types.is_struct(values.type):
        return sum(_estimate_byte_sizes(field) for field in values.flatten())
    if pa.types.is_primitive(values.type):
        return np.full(len(values), 8)
    if pa.types.is_list(values.type):
        return (
            8 * pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
            + 8
        )
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 8


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def typed(field: pa.Field) -> pa.Array:
        column = columns[field.name]
        is_arrow = isinstance(column, pa.Array)
        return column.cast(field.type) if is_arrow else pa.array(column, field.type)

    return pa.RecordBatch.from_arrays([typed(field) for field in schema], schema=schema)


def _configure_worker_imports(spark: SparkSession) -> None:
    """Point a local session's workers at this checkout. A cluster has the package installed."""
    context = spark.sparkContext
    checkout = str(Path(__file__).resolve().parents[2])
    paths = context.environment.get("PYTHONPATH", "").split(os.pathsep)
    if context.master.startswith("local") and checkout not in paths:
        context.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*paths, checkout])
        )
