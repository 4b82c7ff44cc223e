"""Spark session setup and shared scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from vagalake.sources.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
CONCURRENT_JOBS = 4
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_sweeper: ContextVar[ScratchSpace | None] = ContextVar("sweeper", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Unspecified settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName("vagalake").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This session's folder under ``spark.checkpoint.dir``, which outlives any executor.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="vagalake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so multiple plan branches can reuse it without recomputation."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_scratch(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back. Use instead of :func:`materialize` in loops.

    A checkpoint inherits its plan's size estimate, which joins inflate on every iteration. A Parquet table is
    planned using its actual size.
    """
    return ScratchSpace().store(rows, prefix)


class ScratchSpace:
    """Context manager for temporary tables in the shared directory, which are deleted on exit.

    Only directories created by or registered with this instance are deleted.
    """

    def __init__(self) -> None:
        self._made: list[tuple[DataFrame, Folder]] = []
        self._sweeper = _sweeper.get()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*(table for table, _ in self._made))

    def store(self, rows: DataFrame, prefix: str) -> DataFrame:
        """Write ``rows`` to a new scratch directory and return a DataFrame that reads from it."""
        folder = Folder(rows.sparkSession, new_scratch_path(rows.sparkSession, prefix))
        rows.write.parquet(folder.path)
        table = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
        for owner in filter(None, (self, self._sweeper)):
            owner._made.append((table, folder))
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables now, e.g. an iteration's output once the next is stored. Ignore untracked tables."""
        for entry in [
            entry for entry in self._made if any(entry[0] is table for table in tables)
        ]:
            fs, path = entry[1].resolved()
            fs.delete(path, True)
            self._made = [other for other in self._made if other is not entry]


@contextmanager
def sweeping_scratch() -> Iterator[None]:
    """On exit, delete the scratch tables left by calls in the block, including those backing returned DataFrames.

    Any result needed afterwards must be stored in a :class:`ScratchSpace` created before the block.
    """
    with ScratchSpace() as scratch:
        token = _sweeper.set(scratch)
        try:
            yield
        finally:
            _sweeper.reset(token)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist it on exit. Cached blocks are recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block to limit a job's disk usage.

    By default they remain until garbage collection runs on the driver. The setting is session-wide, so it also affects
    other threads, which at worst recompute a shuffle.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


@contextmanager
def job_pool(
    spark: SparkSession, size: int = CONCURRENT_JOBS
) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits Spark jobs to a thread pool in the caller's job group. Wait for them on exit."""
    with ThreadPoolExecutor(size) as pool:
        yield lambda job, *args: pool.submit(
            inheritable_thread_target(spark)(job), *args
        )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently to keep executors busy while one of the jobs commits."""
    with job_pool(spark) as submit:
        futures = [submit(job, item) for item in items]
    return [future.result() for future in futures]
