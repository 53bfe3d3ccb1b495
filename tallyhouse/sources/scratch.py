"""Checkpoint intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import resolve_hadoop_path


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="tallyhouse-")


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_root()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``."""
    return f"{_shared_root(spark)}/tallyhouse-{purpose}-{uuid4().hex}"


class Scratch:
    """A temporary folder that is deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = scratch_folder(spark, "scratch")

    def new_path(self) -> str:
        """Return a unique subfolder path."""
        return f"{self._folder}/{uuid4().hex}"

    def checkpoint(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back to truncate its lineage."""
        path = self.new_path()
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


_active_checkpoints: list[Scratch] = []
_scoped_checkpoints: ContextVar[list[Scratch]] = ContextVar("passing_checkpoints")


def checkpoint(df: DataFrame) -> DataFrame:
    """Like ``Scratch.checkpoint``, but defer cleanup so a returned DataFrame stays readable."""
    scratch = Scratch(df.sparkSession)
    _scoped_checkpoints.get(_active_checkpoints).append(scratch)
    return scratch.checkpoint(df)


def release_checkpoints() -> None:
    """Delete this process's unscoped ``checkpoint`` data. Call after all results are written."""
    while _active_checkpoints:
        _active_checkpoints.pop().remove()


@contextmanager
def passing_checkpoints() -> Iterator[None]:
    """Scope this thread's ``checkpoint`` calls to a block and delete their data on exit.

    The block must write out its result before exiting.
    """
    checkpoints: list[Scratch] = []
    token = _scoped_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for scratch in checkpoints:
            scratch.remove()
