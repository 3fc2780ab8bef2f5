"""Intermediate tables on shared storage, so that completed work survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forecourt.session import is_local
from forecourt.sources.folders import Folder

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in this application's own subfolder of ``spark.checkpoint.dir``.

    The subfolder is made on first use and lasts until the application ends.
    """
    return f"{_scoped_folder.get() or _get_application_folder(spark)}/{label}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and return a DataFrame that reads it back.

    Unlike a checkpoint, Parquet allows column pruning on later reads and gives the optimizer
    the actual size, which stops estimation errors from compounding in iterative jobs.
    """
    return _stored(df, new_scratch_path(df.sparkSession, "table"))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build()`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, "table")
    with short_lived_scratch(spark):
        return _stored(build(), path)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside a ``with`` block when it exits."""
    with Folder(spark, _get_application_folder(spark)).subfolder_for_block(
        "block"
    ) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_folder(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_folders:
        _application_folders[key] = Folder(spark, checkpoint_dir).subfolder_until_exit(
            "forecourt"
        )
    return _application_folders[key]


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temp folder only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if is_local(sc.master):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
