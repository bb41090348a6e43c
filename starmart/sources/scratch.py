"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.files import ManagedFolder

# Writer options for tables as large as a whole feed: smaller than Snappy, and nearly as fast.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="starmart-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return f"file:{temp_dir.name}"


def resolve_output_dir(spark: SparkSession, target: str | None) -> str:
    """Return ``target`` if given, otherwise a unique path under the checkpoint directory."""
    return (
        str(target)
        if target
        else ManagedFolder(spark, get_checkpoint_dir(spark), "output").path
    )


def save(rows: DataFrame, target: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to a directory that must not exist yet, and read them back."""
    output_dir = resolve_output_dir(rows.sparkSession, target)
    rows.write.parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


class ScratchDir(ManagedFolder):
    """A working directory for a job's intermediate results.

    As a context manager, it is deleted on exit. Jobs whose lazy result still reads from it should
    skip the ``with`` block and leave cleanup to the shared storage's retention policy.
    """

    def __init__(self, spark: SparkSession, compact: bool = False):
        super().__init__(spark, get_checkpoint_dir(spark), "scratch")
        self._options = COMPRESSION_OPTIONS if compact else {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def new_path(self) -> str:
        """Return a unique path inside this directory."""
        return f"{self.path}/{uuid.uuid4().hex}"

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and read them back, computing them once and truncating lineage.

        Unlike a checkpoint, a Parquet table has a known size and supports column pruning, so
        downstream joins are planned from actual sizes rather than estimates.
        """
        path = self.new_path()
        rows.write.options(**self._options).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)
