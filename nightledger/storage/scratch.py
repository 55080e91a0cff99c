"""Scratch space on storage shared by all cluster nodes."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from nightledger.storage.files import (
    NO_SUCCESS_MARKER_OPTIONS,
    FileSystem,
    TemporaryFolder,
    literal_path,
)


class ScratchScope:
    """Tracks the intermediate results of a unit of work, such as a nightly load or a micro-batch."""

    def __init__(self, outer: "ScratchScope | None"):
        self.outer = outer
        self.folders: list[TemporaryFolder] = []

    def outlive(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize ``df`` in the outer scope so that it stays readable after this scope exits."""
        return _materialize_to_parquet(df, label, self.outer)

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize ``df`` and retain it until this scope is cleared, regardless of the active scope."""
        return _materialize_to_parquet(df, label, self)

    def clear(self) -> None:
        """Delete this scope's temporary folders."""
        while self.folders:
            self.folders.pop().remove()


_SCOPE: ContextVar[ScratchScope | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Open a scope that deletes its materialized data on exit."""
    scope = ScratchScope(_SCOPE.get())
    token = _SCOPE.set(scope)
    try:
        yield scope
    finally:
        _SCOPE.reset(token)
        scope.clear()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path below ``spark.checkpoint.dir``, in a folder named after the application."""
    return f"{_application_folder(spark)}/{label}-{uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch space and read it back, so that it is computed only once.

    The copy survives executor loss, truncates the lineage, and gives the optimizer accurate size
    statistics. It is deleted when the enclosing ``scratch_scope`` exits, or else on application exit.
    """
    return _materialize_to_parquet(df, label, _SCOPE.get())


def create_temporary_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder with the same lifetime as a materialized DataFrame."""
    return _new_folder(spark, label, _SCOPE.get())


def _materialize_to_parquet(
    df: DataFrame, label: str, scope: ScratchScope | None
) -> DataFrame:
    folder = _new_folder(df.sparkSession, label, scope)
    df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(folder, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(folder))


def _new_folder(spark: SparkSession, label: str, scope: ScratchScope | None) -> str:
    parent = _application_folder(spark)
    folder = TemporaryFolder(FileSystem(spark, parent), f"{parent}/{label}")
    if scope:
        scope.folders.append(folder)
    return folder.path


def _application_folder(spark: SparkSession) -> str:
    return f"{_shared_folder(spark)}/nightledger-{spark.sparkContext.applicationId}"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_fallback_folder()


@cache
def _local_fallback_folder() -> str:
    prefix = f"file:{tempfile.gettempdir()}/nightledger"
    return TemporaryFolder(FileSystem(SparkSession.active(), prefix), prefix).path
