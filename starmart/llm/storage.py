"""Shared storage for the corpus operators: intermediate tables and memory-mapped models."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from starmart.llm.arrays import to_list_array
from starmart.sources import files
from starmart.sources.scratch import ScratchDir, get_checkpoint_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchDir]:
    """Yield a scratch directory for a multi-step job that materializes each step as a table.

    Shuffle files are not needed once a step is materialized, so eager shuffle cleanup is enabled.
    Peak shuffle disk usage is then that of the largest step rather than the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with ScratchDir(spark) as scratch:
            yield scratch
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and a path within it, for use in tasks."""
    return FileSystem.from_uri(quote(path, safe=":/@"))


@dataclass(frozen=True)
class MappedArrays:
    """Named arrays in a memory-mapped Arrow file, so that tasks on a node share one copy."""

    path: str

    @classmethod
    def publish(
        cls, spark: SparkSession, arrays: Mapping[str, np.ndarray | pa.Array]
    ) -> MappedArrays:
        """Write arrays to shared storage and, unless it is mounted, copy them to executors."""
        sink = pa.BufferOutputStream()
        _write_arrays(sink, arrays)
        path = files.qualify_path(spark, _new_model_path(get_checkpoint_dir(spark)))
        files.create_file(spark, path, sink.getvalue().to_pybytes())
        return cls(path).distribute(spark)

    @classmethod
    def write(
        cls, directory: str, arrays: Mapping[str, np.ndarray | pa.Array]
    ) -> MappedArrays:
        """Write arrays to a new file from within a task.

        ``directory`` must be fully qualified. Call ``distribute`` on the driver afterwards.
        """
        path = _new_model_path(directory)
        file_system, file_path = locate(path)
        file_system.create_dir(file_path.rpartition("/")[0])
        with file_system.open_output_stream(file_path) as stream:
            _write_arrays(stream, arrays)
        return cls(path)

    def distribute(self, spark: SparkSession) -> MappedArrays:
        """Distribute the file to executors unless it is on a mounted file system."""
        if not self.path.startswith("file:"):
            spark.sparkContext.addFile(self.path)
        return self

    def open(self) -> dict[str, np.ndarray | pa.Array]:
        """Memory-map the file and return zero-copy arrays: NumPy for numbers, Arrow for strings."""
        if self.path.startswith("file:"):
            local_path = self.path.removeprefix("file:")
        else:
            local_path = SparkFiles.get(self.path.rpartition("/")[2])
        batch = pa.ipc.open_file(pa.memory_map(local_path)).get_batch(0)
        arrays = {name: batch[name].values for name in batch.schema.names}
        return {
            name: array.to_numpy() if pa.types.is_primitive(array.type) else array
            for name, array in arrays.items()
        }


def _new_model_path(directory: str) -> str:
    return f"{directory}/model-{uuid.uuid4().hex}.arrow"


def _write_arrays(
    stream: pa.NativeFile, arrays: Mapping[str, np.ndarray | pa.Array]
) -> None:
    batch = pa.record_batch(
        {
            name: to_list_array(array, np.array([0, len(array)]))
            for name, array in arrays.items()
        }
    )
    with pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write(batch)
