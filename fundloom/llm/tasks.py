"""Helpers for running Arrow functions on size-bounded batches in Spark tasks."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from fundloom.session import new_scratch_dir, get_shuffle_partitions

BATCH_BYTES = 4 << 20
# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
ROW_BYTES = 64

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_contexts: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors so that Python workers can import it without installing it."""
    context = spark.sparkContext
    if context in _shipped_contexts or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        f"{new_scratch_dir(spark)}.zip"
    )
    filesystem = path.getFileSystem(context._jsc.hadoopConfiguration())
    stream = filesystem.create(path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    context.addPyFile(filesystem.makeQualified(path).toString())
    _shipped_contexts.add(context)


def map_text_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to batches containing about ``BATCH_BYTES`` of ``column`` each. Rows are never split."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: map(func, split_batches_by_size(batches, column)), schema
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func(table, offsets)`` to complete groups, batching many small groups into each call.

    Group ``i`` spans rows ``offsets[i]`` to ``offsets[i + 1]`` of the table. The caller must limit group size.
    """
    ship_library(rows.sparkSession)
    sorted_df = rows.repartition(
        get_shuffle_partitions(rows), *keys
    ).sortWithinPartitions(*keys)
    return sorted_df.mapInArrow(
        lambda batches: (
            func(*chunk) for chunk in _iter_complete_groups(batches, keys)
        ),
        schema,
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``size`` bytes of ``column``, plus up to one extra row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(row_sizes) - row_sizes) // size, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        key_changed = np.any(
            [np.diff(table[key].to_numpy()) != 0 for key in keys], axis=0
        )
        group_starts = np.append(0, np.flatnonzero(key_changed) + 1)
        if len(group_starts) > 1:
            yield table.slice(0, group_starts[-1]), group_starts
        pending_batches = table.slice(group_starts[-1]).to_batches()
    if pending_batches:
        table = pa.Table.from_batches(pending_batches)
        yield table, np.array([0, table.num_rows])
