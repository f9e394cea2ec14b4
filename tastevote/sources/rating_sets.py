"""Export train/test splits in the rating file format for use outside Spark."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastevote.filesystem import FileSystem
from tastevote.functions.ratings import format_rating
from tastevote.operators.dataset import PAIR_KEYS
from tastevote.operators.frames import estimate_partition_count
from tastevote.sources.store import Export


def export_rating_sets(
    ratings: DataFrame, test_conditions: Mapping[str, Column]
) -> Export:
    """Export each named split to `<name>.base` and `<name>.test` folders of headerless tab-separated files.

    When a folder's files are read in part-number order, rows are sorted numerically by user, then movie.
    """
    line = F.concat_ws(
        "\t", *PAIR_KEYS, F.coalesce(format_rating(), F.lit("")), "rated_at"
    )
    return _export_splits(ratings.withColumn("line", line), test_conditions)


def export_line_sets(lines: DataFrame, test_conditions: Mapping[str, Column]) -> Export:
    """Like `export_rating_sets`, but write raw lines unchanged. Lines with non-numeric IDs sort first."""
    id_columns = {
        name: F.expr(rf"try_cast(split_part(line, '\t', {field_no}) AS DECIMAL(38))")
        for field_no, name in enumerate(PAIR_KEYS, 1)
    }
    return _export_splits(lines.withColumns(id_columns), test_conditions)


def _export_splits(lines: DataFrame, test_conditions: Mapping[str, Column]) -> Export:
    """Build an export that shuffles the lines once, before exploding them into one copy per split."""
    set_names = [
        f"{name}.{suffix}" for name in test_conditions for suffix in ("base", "test")
    ]
    set_indexes = F.array(
        *(
            2 * index + condition.cast("int")
            for index, condition in enumerate(test_conditions.values())
        )
    )

    def write(folder: str) -> None:
        sort_keys = [*PAIR_KEYS, "line_no"]
        fs = FileSystem(lines.sparkSession, folder)
        exploded = lines.repartitionByRange(
            estimate_partition_count(lines), *sort_keys
        ).withColumn("set", F.explode(set_indexes))
        exploded.sortWithinPartitions("set", *sort_keys).select(
            "set", "line"
        ).write.partitionBy("set").text(folder)
        for index, name in enumerate(set_names):
            fs.make_folder(f"{folder}/set={index}")
            fs.rename(f"{folder}/set={index}", f"{folder}/{name}")

    return Export(write)
