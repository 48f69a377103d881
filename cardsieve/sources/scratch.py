"""Working folders under `spark.checkpoint.dir`, where results outlive the executors that computed them."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cardsieve.sources import files

# This module only deletes directories whose names it generated.
_PROCESS_FOLDER = f"cardsieve-{uuid4().hex}"
_current_folder: ContextVar[str] = ContextVar("scratch_folder", default=_PROCESS_FOLDER)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_shared_folder(spark)}/{_current_folder.get()}/{purpose}-{uuid4().hex}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in this context on exit. They must not be read afterwards.

    Scratch directories created outside any scope are kept, because a lazily evaluated result may still need them.
    """
    name = f"cardsieve-{uuid4().hex}"
    scope_dir = f"{_shared_folder(spark)}/{name}"
    token = _current_folder.set(name)
    try:
        yield
    finally:
        _current_folder.reset(token)
        _delete(spark, scope_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once by writing it to Parquet and reading it back.

    This truncates lineage, allows downstream column pruning, and gives Spark accurate size statistics for
    deciding whether to broadcast it.
    """
    return _write(df, new_folder(df.sparkSession, "rows"))


class LoopState:
    """The materialized state of an iterative algorithm. Only the latest state is kept on disk."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize the next state and delete the previous one, which must not be read again."""
        spark = df.sparkSession
        previous_dir, self._folder = self._folder, new_folder(spark, "loop")
        state = _write(df, self._folder)
        if previous_dir:
            _delete(spark, previous_dir)
        return state


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where tasks run as threads in the driver."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _shared_folder(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if is_local_session(spark):
        return _private_folder()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


@cache
def _private_folder() -> str:
    """Return a temp directory for local sessions, readable only by the current user and removed at process exit."""
    temp_dir = tempfile.mkdtemp(prefix="cardsieve-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _write(df: DataFrame, scratch_dir: str) -> DataFrame:
    df.write.parquet(scratch_dir)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


def _delete(spark: SparkSession, scratch_dir: str) -> None:
    fs, hadoop_path = files.resolve(spark, scratch_dir)
    fs.delete(hadoop_path, True)
