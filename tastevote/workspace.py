"""Materialize intermediate tables in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tastevote.filesystem import FileSystem
from tastevote.housekeeping import CleanupScheduler

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 1 << 20,
    "parquet.page.size.row.check.min": 1,
}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_housekeeper = CleanupScheduler()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without the setting."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tastevote-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/tastevote-{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, requested: str | None) -> str:
    """Return the requested output location, defaulting to a new path in the shared folder."""
    return requested or new_folder_path(spark, "output")


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute `rows` once and truncate its lineage. The result is bound to `spark`, by default the input's session.

    Unlike a cache, the written table uses no executor memory and gives the optimizer accurate size statistics.
    It is deleted when the enclosing `scratch_scope` exits or, outside a scope, when the application ends.
    """
    return _write_scratch(rows, spark or rows.sparkSession)[0]


def materialize_wide(rows: DataFrame) -> DataFrame:
    """Like `materialize`, for rows that hold long arrays or blobs.

    Writes small row groups, because Spark reads up to 4,096 rows of a row group at once regardless of their size.
    """
    return _write_scratch(rows, rows.sparkSession, **_SMALL_ROW_GROUP_OPTIONS)[0]


def iterate_to_fixed_point(
    step: Callable[[DataFrame], DataFrame], start: DataFrame, convergence_sql: str
) -> DataFrame:
    """Apply `step` until the table converges, keeping only the latest iteration on disk.

    `convergence_sql` is a SQL aggregate whose value must change whenever the table does.
    """
    df = start
    previous_metric = None
    stale_folder = None
    while True:
        state, folder = _write_scratch(df, df.sparkSession)
        if stale_folder:
            FileSystem(state.sparkSession, stale_folder).remove(stale_folder)
        current_metric = state.selectExpr(convergence_sql).first()
        if current_metric == previous_metric:
            return state
        df = step(state)
        previous_metric = current_metric
        stale_folder = folder


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for the duration of the block, preserving its partitioning."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block when it exits."""
    folder = new_folder_path(spark, "scratch")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        FileSystem(spark, folder).remove(folder)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate tables."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, compute())


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def _write_scratch(
    rows: DataFrame, spark: SparkSession, **options: object
) -> tuple[DataFrame, str]:
    scope_folder = _scope_folder.get()
    folder = (
        f"{scope_folder}/{uuid.uuid4().hex}"
        if scope_folder
        else new_folder_path(spark, "scratch")
    )
    rows.write.options(**options).parquet(folder)
    if not scope_folder:
        FileSystem(spark, folder).remove_at_exit(folder)
    # The upstream lineage can now be garbage collected. Skip local mode: its JVM also runs tasks, so the heap would just regrow.
    if (
        not _is_local(spark)
        and spark.conf.get("spark.tastevote.housekeeping", "true").lower() == "true"
    ):
        _housekeeper.clean_up(spark)
    return spark.read.schema(rows.schema).parquet(folder), folder
