"""Distribute a block matrix multiplication over Spark tasks.

Counting votes and scoring every movie for every user are products of large matrices. Written as joins they
would emit a row per term: every pair of movies in a history, or every history movie with every candidate.
Instead, movies are hash-partitioned into *strips* and users into *shards*, and each task computes one cell of
that grid with NumPy. A task buffers one strip (the build side) and streams its shard in chunks, so its memory
does not grow with the number of users. Skew is limited because a popular movie is spread over all shards, and
a very active user over all strips. The grid uses no broadcast or collect, and a failed task is simply retried.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastevote.operators.columns import PACKED_SCHEMA, Cells, packed_row, plain_row

# Output rows in columnar form: one array or list per column.
ColumnBatch = Mapping[str, object]
# Reduces all chunks of a task to one aggregate per movie.
StripAggregator = Callable[[Iterator[pa.Table]], Iterable[tuple[int, Cells]]]

# Session settings that size the grid, and their defaults.
_SIZES = {
    "spark.tastevote.valuesPerStrip": 1 << 22,
    "spark.tastevote.valuesPerShard": 1 << 25,
    "spark.tastevote.bytesPerChunk": 1 << 24,
}
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 1 << 20
_MIN_VALUES_PER_SHARD = 1 << 14
# Beyond this many tasks, shards get larger instead. They are streamed, so this costs time but no extra memory.
_MAX_TASKS = 1 << 17
_TREE_WIDTH = 32


class StripPartitioner(NamedTuple):
    """Assigns movies to `count` strips, either directly by hash or via `packing`, which maps hash slots to strips."""

    count: int
    packing: tuple[int, ...] = ()


@dataclass(frozen=True)
class TaskGrid:
    """A grid of `strips` by `shards` Spark tasks."""

    strips: int
    shards: int
    packing: tuple[int, ...] = ()

    @classmethod
    def over(
        cls, spark: SparkSession, strips: StripPartitioner, streamed_values: int
    ) -> TaskGrid:
        """Create a grid like `sized`, but from an existing strip partitioner."""
        return replace(
            cls.sized(spark, strips.count, streamed_values), packing=strips.packing
        )

    @classmethod
    def sized(
        cls, spark: SparkSession, min_strips: float, streamed_values: int
    ) -> TaskGrid:
        """Create a grid of at least two tasks, with enough shards to bound each task's work and use every core."""
        n_cores = spark.sparkContext.defaultParallelism
        n_strips = max(math.ceil(min_strips), 1)
        shards_for_size = min(
            math.ceil(streamed_values / _get_size_setting(spark, "valuesPerShard")),
            _MAX_TASKS // n_strips,
        )
        shards_for_cores = min(
            n_cores // n_strips, streamed_values // _MIN_VALUES_PER_SHARD
        )
        return cls(
            n_strips, max(shards_for_size, shards_for_cores, 2 if n_strips == 1 else 1)
        )

    def strip_of(self) -> str:
        """Return a SQL expression that maps `movie_id` to its strip."""
        if not self.packing:
            return hash_slot_sql(self.strips)
        return f"CAST(split('{','.join(map(str, self.packing))}', ',') AS ARRAY<INT>)[{hash_slot_sql(len(self.packing))}]"

    def scatter(
        self, rows: DataFrame, shard_key: str, strips: str | None = None
    ) -> DataFrame:
        """Add `shard` and `strip`, replicating each row to every strip in the SQL array `strips` (default: all)."""
        return rows.selectExpr(
            "*",
            f"CAST(pmod(xxhash64({shard_key}), {self.shards}) AS INT) AS shard",
            f"explode({strips or f'sequence(0, {self.strips - 1})'}) AS strip",
        )

    def in_parts(self, spark: SparkSession) -> TaskGrid:
        """Return a single-strip grid that splits each shard into enough equal *parts* to use every core."""
        return TaskGrid(
            1,
            self.shards
            * math.ceil(spark.sparkContext.defaultParallelism / self.shards),
        )

    def scatter_parts(self, rows: DataFrame) -> DataFrame:
        """Like `scatter`, but derive the shard from an existing `part` column."""
        strip_expr = f"explode(sequence(0, {self.strips - 1})) AS strip"
        return rows.selectExpr("*", f"part % {self.shards} AS shard", strip_expr)

    def reduce(
        self,
        scattered_df: DataFrame,
        aggregate_fn: StripAggregator,
        merge_fn: StripAggregator,
        schema: str,
    ) -> DataFrame:
        """Reduce scattered rows to one aggregate per `movie_id`, as arrays or in `PACKED_SCHEMA`.

        `aggregate_fn` turns chunks of rows into partial aggregates, and `merge_fn` sums a movie's packed partials.
        Shards are merged by tree reduction, which bounds the fan-in of each task.
        """
        if self.shards == 1:
            return _aggregate_strips(
                self._into_cells(scattered_df), aggregate_fn, schema
            )
        next_grid = replace(self, shards=math.ceil(self.shards / _TREE_WIDTH))
        partials = _aggregate_strips(
            self._into_cells(scattered_df), aggregate_fn, PACKED_SCHEMA
        ).selectExpr(
            "*",
            f"{self.strip_of()} AS strip",
            f"spark_partition_id() % {next_grid.shards} AS shard",
        )
        return next_grid.reduce(partials, merge_fn, merge_fn, schema)

    def merge(
        self, partials: DataFrame, merge_fn: StripAggregator, schema: str
    ) -> DataFrame:
        """Merge a small number of partial aggregates per `movie_id` in a single stage."""
        assigned_df = partials.selectExpr(
            "*", f"{self.strip_of()} AS strip", "0 AS shard"
        )
        return _aggregate_strips(
            TaskGrid(self.strips, 1)._into_cells(assigned_df), merge_fn, schema
        )

    def combine(
        self,
        movies: DataFrame,
        scattered_df: DataFrame,
        compute_fn: Callable[[pa.Table, pa.Table], Iterable[ColumnBatch]],
        schema: str,
        reduce_fn: Callable[[pa.Table], Iterable[ColumnBatch]] | None = None,
        strips: str | None = None,
        packed: bool = False,
    ) -> DataFrame:
        """Apply `compute_fn` to each strip of `movies`, sorted by `movie_id`, and each chunk routed to that strip.

        With `reduce_fn`, a task reduces its results incrementally and emits only the final aggregate. With the SQL
        array `strips`, a row of `movies` is assigned to those strips instead of its own. With `packed`, `movies`
        holds unpacked vote columns, which a task converts to `PACKED_SCHEMA` as they arrive.
        """
        replicas = self._copy_to_shards(
            movies, f"explode({strips})" if strips else self.strip_of()
        )
        build_side = replicas.selectExpr(
            "strip",
            "shard",
            "held",
            f"{_placeholder_struct_sql(scattered_df)} AS streamed",
        )
        stream_side = scattered_df.selectExpr(
            "strip",
            "shard",
            f"{_placeholder_struct_sql(movies)} AS held",
            "struct(*) AS streamed",
        )
        partitioned_df = self._into_cells(build_side.union(stream_side))
        output_schema = _ddl_to_arrow_schema(schema)
        chunk_bytes = _get_size_setting(movies.sparkSession, "bytesPerChunk")

        def compute_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            build_batches: list[pa.RecordBatch] = []
            for chunk in _iter_chunks(
                _buffer_build_side(batches, build_batches, packed), chunk_bytes
            ):
                yield from _to_batches(
                    (
                        compute_fn(pa.Table.from_batches(build_batches), chunk)
                        if build_batches
                        else ()
                    ),
                    output_schema,
                )
                # Building the next chunk needs twice its size in memory, so release this one first.
                del chunk
                pa.default_memory_pool().release_unused()

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            results = compute_chunks(batches)
            return (
                _reduce_results(
                    _iter_chunks(results, chunk_bytes), reduce_fn, output_schema
                )
                if reduce_fn
                else results
            )

        build_side_first = partitioned_df["held.movie_id"].asc_nulls_last()
        return _map_in_arrow(
            partitioned_df.select("held", "streamed").sortWithinPartitions(
                build_side_first
            ),
            process_partition,
            schema,
        )

    def _copy_to_shards(self, movies: DataFrame, strip: str) -> DataFrame:
        """Replicate each row to every shard, using a tree to bound the fan-out of each task."""
        replicas = movies.selectExpr(
            f"{strip} AS strip", "0 AS shard", "struct(*) AS held"
        )
        n_replicas = 1
        while n_replicas < self.shards:
            if n_replicas > 1:
                replicas = TaskGrid(self.strips, n_replicas)._into_cells(replicas)
            step = n_replicas
            n_replicas = min(n_replicas * _TREE_WIDTH, self.shards)
            replicas = replicas.selectExpr(
                "strip",
                f"explode(sequence(shard, {n_replicas - 1}, {step})) AS shard",
                "held",
            )
        return replicas

    def _into_cells(self, rows: DataFrame) -> DataFrame:
        """Repartition to one partition per cell. Hash partitioning would give some tasks several and others none."""
        indexed_df = rows.selectExpr("*", f"strip * {self.shards} + shard AS cell")
        return indexed_df.repartitionById(self.strips * self.shards, "cell")


def pack_columns(columns: DataFrame) -> DataFrame:
    """Convert rows of a `movie_id` and parallel arrays to `PACKED_SCHEMA`."""
    return _aggregate_strips(columns, _iter_movie_columns, PACKED_SCHEMA)


def combine_with_broadcast(
    movies: DataFrame,
    small_table: pa.Table,
    compute_fn: Callable[[pa.Table, pa.Table], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Like `TaskGrid.combine`, but send `small_table` to every task and treat each chunk of `movies` as a strip."""
    output_schema = _ddl_to_arrow_schema(schema)
    chunk_bytes = _get_size_setting(movies.sparkSession, "bytesPerChunk")

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _iter_chunks(batches, chunk_bytes):
            yield from _to_batches(
                compute_fn(table.sort_by("movie_id"), small_table), output_schema
            )

    return _map_in_arrow(movies, process_partition, schema)


def make_chunker(
    spark: SparkSession,
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.Table]]:
    """Return an executor-side function that groups batches into chunks of the configured size."""
    return partial(_iter_chunks, chunk_bytes=_get_size_setting(spark, "bytesPerChunk"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Spark reads the setting only when a job runs, so it has to stay set.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(_ARROW_BATCH_BYTES))


def hash_slot_sql(n_slots: int) -> str:
    """Return a SQL expression that maps `movie_id` to its hash slot."""
    return f"pmod(hash(movie_id), {n_slots})"


def get_strip_capacity(spark: SparkSession) -> int:
    """Return the maximum number of build-side matrix values that one task may keep in memory."""
    return _get_size_setting(spark, "valuesPerStrip")


def _get_size_setting(spark: SparkSession, name: str) -> int:
    key = f"spark.tastevote.{name}"
    return int(spark.conf.get(key, None) or _SIZES[key])


def _iter_movie_columns(
    chunks: Iterable[pa.Table | pa.RecordBatch],
) -> Iterator[tuple[int, Cells]]:
    for chunk in chunks:
        arrays = {
            name: chunk[name] for name in chunk.column_names if name != "movie_id"
        }
        for row_index, movie_id in enumerate(chunk["movie_id"].to_pylist()):
            yield movie_id, {
                name: list_array[row_index].values.to_numpy()
                for name, list_array in arrays.items()
            }


def _to_packed_batch(columns: pa.RecordBatch) -> pa.RecordBatch:
    return pa.concat_batches(
        [
            pa.record_batch(packed_row(*column))
            for column in _iter_movie_columns([columns])
        ]
    )


def _aggregate_strips(rows: DataFrame, fold: StripAggregator, schema: str) -> DataFrame:
    output_schema = _ddl_to_arrow_schema(schema)
    chunker = make_chunker(rows.sparkSession)
    to_row = packed_row if schema == PACKED_SCHEMA else plain_row

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_batches(
            (to_row(*movie_aggregate) for movie_aggregate in fold(chunker(batches))),
            output_schema,
        )

    return _map_in_arrow(rows, process_partition, schema)


def _map_in_arrow(rows: DataFrame, run: Callable, schema: str) -> DataFrame:
    """Call `mapInArrow` with size-limited input and output batches."""
    limit_arrow_batch_size(rows.sparkSession)

    def run_and_rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _iter_chunks(run(batches), _ARROW_BATCH_BYTES):
            yield from table.to_batches()
        # Python workers are reused across tasks, and an idle one would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run_and_rebatch, schema)


def _placeholder_struct_sql(rows: DataFrame) -> str:
    """Return SQL for a placeholder struct. Arrays are empty, as Arrow writes runs of null lists in quadratic time."""
    field_exprs = (
        f"CAST({'array()' if sql_type.startswith('array') else 'NULL'} AS {sql_type}) AS {name}"
        for name, sql_type in rows.dtypes
    )
    return f"struct({', '.join(field_exprs)})"


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_batches(
    results: Iterable[ColumnBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (pa.RecordBatch.from_pydict(result, schema) for result in results)


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.Table]:
    """Group batches into contiguous tables of about `chunk_bytes` bytes."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.get_total_buffer_size()
        if pending_bytes >= chunk_bytes:
            yield _drain_to_table(pending)
            pending_bytes = 0
    if pending:
        yield _drain_to_table(pending)


def _drain_to_table(batches: list[pa.RecordBatch]) -> pa.Table:
    """Copy the batches into one contiguous table, then clear the list so that their memory can be freed."""
    table = pa.Table.from_batches(batches).combine_chunks()
    batches.clear()
    return table


def _reduce_results(
    chunks: Iterable[pa.Table], reduce_fn: Callable, schema: pa.Schema
) -> Iterator:
    acc: list[pa.RecordBatch] = []
    for chunk in chunks:
        chunk_result = list(_to_batches(reduce_fn(chunk), schema))
        acc = (
            list(
                _to_batches(
                    reduce_fn(pa.Table.from_batches(acc + chunk_result)), schema
                )
            )
            if acc
            else chunk_result
        )
    yield from acc


def _buffer_build_side(
    batches: Iterable[pa.RecordBatch], held: list, packed: bool
) -> Iterator[pa.RecordBatch]:
    """Append a cell's leading build-side rows to `held`, and yield the stream-side rows that follow."""
    for batch in batches:
        n_build_rows = len(batch) - batch["held"].field("movie_id").null_count
        if n_build_rows:
            build_batch = pa.RecordBatch.from_struct_array(batch["held"][:n_build_rows])
            held.append(_to_packed_batch(build_batch) if packed else build_batch)
        if n_build_rows < len(batch):
            yield pa.RecordBatch.from_struct_array(batch["streamed"][n_build_rows:])
