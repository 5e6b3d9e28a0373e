"""Parquet tables that are bucketed and sorted by a key, so that a join on that key neither shuffles nor sorts them.

Spark reads a table's bucket spec from the catalog. Here it is encoded in directory names, and a catalog entry exists
only while a reader or writer is being set up, so the tables persist across sessions without a metastore. The entries
are external tables, so dropping them does not delete the files.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobglean.sources.folders import (
    list_committed_versions,
    folder_bytes,
    qualify_path,
    escape_glob,
    next_version,
)

# Compaction fan-in: this many segments with the same number of appends are merged into one.
FOLDERS_PER_MERGE = 8
# A table that exceeds this bucket size is rewritten with buckets a quarter of the size.
BYTES_PER_BUCKET = 256 * 2**20
_MAX_BUCKETS = 100_000
# Lets Spark use the sort order of single-file buckets, at the cost of listing files during query planning.
BUCKET_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"


def compute_num_buckets(spark: SparkSession, size_bytes: int = 0) -> int:
    """Return the bucket count for ``size_bytes``, using the session's shuffle partition count as a minimum."""
    return min(
        max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            size_bytes // BYTES_PER_BUCKET,
        ),
        _MAX_BUCKETS,
    )


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"jobglean_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write ``df`` to a new directory without a shuffle. Each task writes one file per bucket that it has rows for."""
    # The catalog would resolve a relative path against the warehouse directory.
    location = qualify_path(df.sparkSession, path)
    with _temporary_table(df.sparkSession) as table_name:
        df.write.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            table_name, "parquet", path=location
        )


def read_bucketed(
    spark: SparkSession, paths: Sequence[str], schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read sibling directories written with the same ``key`` and ``num_buckets`` as one bucketed table."""
    parent = escape_glob(qualify_path(spark, paths[0]).rpartition("/")[0])
    dir_names = ",".join(path.rpartition("/")[2] for path in paths)
    location = (
        f"{parent}/{{{dir_names}}}" if len(paths) > 1 else f"{parent}/{dir_names}"
    )
    bucketing = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucketing} LOCATION :path",
            {"path": location},
        )
        return spark.table(table_name)


class _Segment(NamedTuple):
    """A directory holding the rows of appends ``first`` through ``last`` (1-based)."""

    folder: str
    first: int
    last: int
    buckets: int


@dataclass(frozen=True)
class BucketedTable:
    """An append-only table in ``folder``, optimized for repeated joins on ``key``. Supports one writer at a time.

    Each append writes a new segment, which becomes visible once committed. Small segments are compacted in tiers, so
    both read and write amplification grow logarithmically with the number of appends.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: str

    def _segments(self) -> list[_Segment]:
        active_segments = []
        for path in list_committed_versions(self.spark, self.folder):
            groups = re.search(r"appends-(\d+)-(\d+)\.buckets-(\d+)\Z", path).groups()
            segment = _Segment(path, *map(int, groups))
            active_segments = [
                earlier for earlier in active_segments if earlier.first < segment.first
            ] + [segment]
        return active_segments

    def _read(self, segments: list[_Segment]) -> DataFrame:
        if not segments:
            return self.spark.read.schema(self.schema).parquet()
        paths = [segment.folder for segment in segments]
        return read_bucketed(
            self.spark, paths, self.schema, self.key, segments[0].buckets
        )

    def _write(self, df: DataFrame, first: int, last: int, num_buckets: int) -> None:
        path = f"{next_version(self.spark, self.folder)}.appends-{first}-{last}.buckets-{num_buckets}"
        write_bucketed(
            df.repartition(num_buckets, self.key), path, self.key, num_buckets
        )

    def current_folders(self) -> list[str]:
        """Return the active segment directories. Any others under ``folder`` are superseded or uncommitted."""
        return [segment.folder for segment in self._segments()]

    def appends(self) -> int:
        """Return the number of committed appends."""
        return max((segment.last for segment in self._segments()), default=0)

    def buckets(self) -> int:
        """Return the bucket count, which starts at the session's shuffle partition count and grows with the table."""
        return max(
            (segment.buckets for segment in self._segments()),
            default=compute_num_buckets(self.spark),
        )

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later appends do not change the result."""
        return self._read(self._segments())

    def joined_to(self, df: DataFrame, how: str) -> DataFrame:
        """Sort-merge join ``df`` (left) with the table. Only ``df`` is shuffled, so it should have few rows per key.

        ``how`` is ``left_anti`` or ``inner``. The inner join is a lookup, intended for tables with unique keys.

        ``df`` is sorted once and then merged with each segment in turn. A segment has one sorted file per bucket, so it
        can be streamed; reading all segments together would require re-sorting them for every join.
        """
        if how not in ("left_anti", "inner"):
            raise ValueError("A bucketed table is joined by left_anti or inner.")
        self.spark.conf.set(
            BUCKET_ORDERING_CONF, self.spark.conf.get(BUCKET_ORDERING_CONF, "true")
        )
        segment_dfs = [self._read([segment]) for segment in self._segments()] or [
            self._read([])
        ]
        # The partition ID filter is an optimizer barrier. Without it, Spark would push an anti-join below the
        # repartition and below an aggregate that reduces hot keys.
        joined = df.repartition(self.buckets(), self.key).filter(
            F.spark_partition_id() >= 0
        )
        if how == "left_anti":
            return reduce(
                lambda left, right: left.join(right.hint("merge"), self.key, how),
                segment_dfs,
                joined,
            )

        match_cols = [f"match_{i}" for i in range(len(segment_dfs))]
        joined = joined.select(self.key, F.struct("*").alias("row"))
        for right, match_col in zip(segment_dfs, match_cols):
            joined = joined.join(
                right.select(self.key, F.struct("*").alias(match_col)).hint("merge"),
                self.key,
                "left",
            )
        first_match = F.coalesce(*match_cols)
        value_cols = [
            first_match[name].alias(name)
            for name in segment_dfs[0].columns
            if name != self.key
        ]
        return joined.filter(first_match.isNotNull()).select("row.*", *value_cols)

    def make_room(self, extra_bytes: int = 0) -> None:
        """Rewrite the table with more buckets if its size plus ``extra_bytes`` requires them.

        A join or append runs one task per bucket, so call this first when the input is much larger than the table.
        """
        segments = self._segments()
        min_buckets = (
            extra_bytes
            + sum(folder_bytes(self.spark, segment.folder) for segment in segments)
        ) // BYTES_PER_BUCKET
        if min_buckets and self.buckets() < min(min_buckets, _MAX_BUCKETS):
            self._write(
                self._read(segments),
                1,
                self.appends(),
                min(4 * min_buckets, _MAX_BUCKETS),
            )

    def append(self, df: DataFrame) -> None:
        """Append ``df``, which may be derived from the table itself, and compact segments as needed."""
        append_no, span = self.appends() + 1, 1
        self._write(df, append_no, append_no, self.buckets())
        self.make_room()

        while append_no % (span * FOLDERS_PER_MERGE) == 0:
            span *= FOLDERS_PER_MERGE
        to_compact = [
            segment for segment in self._segments() if segment.first > append_no - span
        ]
        if len(to_compact) > 1:
            self._write(
                self._read(to_compact),
                to_compact[0].first,
                append_no,
                to_compact[0].buckets,
            )
