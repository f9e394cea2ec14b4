"""Parquet data skipping for efficient key lookups.

Rows are sorted by an integer key and written in small row groups and pages, with a Bloom filter on the key for each
row group. Lookups express their keys as a predicate that Spark pushes down to the scan. Parquet then skips row groups
using min/max statistics and Bloom filters, and skips pages in the remaining row groups using page-level statistics.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row

PAGE_ROWS = 1000

_ROW_GROUP_BYTES = 1 << 22
_PAGE_BYTES = 1 << 16
_FILE_ROWS = 1 << 24
_BLOOM_FILTER_BYTES = _ROW_GROUP_BYTES // 64
_MAX_LOOKUP_KEYS = 20_000
# Spark pushes down IN lists of up to ten values as equality filters. Longer lists only prune pages by min/max range.
_MAX_IN_LIST_SIZE = 10
_MAX_IN_LISTS = 32


def writer_options(key: str, page_rows: int) -> dict[str, object]:
    """Return the Parquet writer options for rows sorted by `key`.

    A lookup reads all `page_rows` rows of each page with a matching key, so use a smaller value for wide rows.
    """
    return {
        "maxRecordsPerFile": _FILE_ROWS,
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.page.size": _PAGE_BYTES,
        "parquet.page.row.count.limit": page_rows,
        "parquet.page.size.row.check.min": 1,
        # Parquet does not write Bloom filters for dictionary-encoded columns.
        f"parquet.enable.dictionary#{key}": False,
        f"parquet.bloom.filter.enabled#{key}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.candidates.number#{key}": 8,
        "parquet.bloom.filter.max.bytes": _BLOOM_FILTER_BYTES,
    }


def collect_lookup_keys(keys: DataFrame) -> list[Row] | None:
    """The distinct rows of `keys`, or None if there are more than `spark.tastevote.maxLookupKeys`."""
    max_keys = int(
        keys.sparkSession.conf.get(
            "spark.tastevote.maxLookupKeys", str(_MAX_LOOKUP_KEYS)
        )
    )
    key_rows = keys.distinct().orderBy(*keys.columns).limit(max_keys + 1).collect()
    return key_rows if len(key_rows) <= max_keys else None


def build_in_predicate(column: str, values: Iterable[int]) -> str:
    """Build a SQL predicate matching an integer column against `values`, batched to maximize data skipping."""
    values = sorted(set(values))
    batch_size = max(math.ceil(len(values) / _MAX_IN_LISTS), _MAX_IN_LIST_SIZE)
    return _build_or_predicate(
        [
            f"{column} IN ({', '.join(f'{value:d}L' for value in batch)})"
            for batch in batched(values, batch_size)
        ]
    )


def _build_or_predicate(conditions: Sequence[str]) -> str:
    """Combine conditions into a balanced OR tree, because Spark and Parquet traverse predicates recursively."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    middle = len(conditions) // 2
    return f"({_build_or_predicate(conditions[:middle])} OR {_build_or_predicate(conditions[middle:])})"
