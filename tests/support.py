"""Helpers for reading tables and comparing results."""

import contextlib
import functools
import os
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from jobglean import schemas
from tests.brute_force.values import parse_json


@functools.cache
def table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def sql_rows(data_dir, query, tables=schemas.TABLE_SCHEMAS):
    with duckdb.connect() as connection:
        for name in tables:
            path = f"{data_dir}/{name}.parquet"
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df):
    return df.toArrow().to_pylist()


def executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def is_shuffle_free_bucket_join(plan):
    """Return whether the plan has bucketed scans and each feeds a sort-merge join with no exchange in between."""
    ancestors, scan_paths = [], []
    for line in re.findall(r"(?m)^[ :]*[+:]- .*", plan):
        node = line.lstrip(" :+-")
        ancestors = [
            (depth, ancestor)
            for depth, ancestor in ancestors
            if depth < len(line) - len(node)
        ]
        if "Bucketed: true" in node:
            scan_paths.append(
                "\n".join(ancestor for _, ancestor in ancestors).rpartition(
                    "SortMergeJoin"
                )
            )
        ancestors.append((len(line) - len(node), node))
    return bool(scan_paths) and all(
        join and "Exchange" not in join_to_scan for _, join, join_to_scan in scan_paths
    )


def inject_write_failure(monkeypatch, suffix):
    """Make Parquet writes to paths ending in ``suffix`` fail, leaving data files but no ``_SUCCESS`` marker."""
    original_parquet = DataFrameWriter.parquet

    def patched_parquet(writer, path):
        if not path.endswith(suffix):
            return original_parquet(writer, path)
        original_parquet(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"),
            path,
        )
        raise OSError("The job was killed.")

    monkeypatch.setattr(DataFrameWriter, "parquet", patched_parquet)


def _normalize_for_comparison(value):
    if isinstance(value, dict):
        return frozenset(
            (key, _normalize_for_comparison(item)) for key, item in value.items()
        )
    if isinstance(value, list):
        return tuple(map(_normalize_for_comparison, value))
    if hasattr(value, "tzinfo"):
        return value.timestamp()
    return round(value, 9) if isinstance(value, float) else value


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets. ``job_json`` is parsed first because its formatting may vary."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    actual = [
        row | {"job_json": parse_json(row["job_json"])} if "job_json" in row else row
        for row in actual
    ]
    actual_counts = Counter(map(_normalize_for_comparison, actual))
    expected_counts = Counter(map(_normalize_for_comparison, expected))

    def format_examples(rows):
        return sorted(str(dict(sorted(row)))[:900] for row in rows)[:3]

    unexpected = format_examples(actual_counts - expected_counts)
    missing = format_examples(expected_counts - actual_counts)
    assert not (unexpected or missing), "\n".join(
        ["unexpected rows:", *unexpected, "missing rows:", *missing]
    )


def evaluate(spark, expression, values):
    """Evaluate the expression with ``values`` as the string column ``text`` and return results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), "place int, text string")
    return [
        row["result"]
        for row in collect_rows(
            df.select("place", expression.alias("result")).orderBy("place")
        )
    ]


@contextlib.contextmanager
def settings(spark, changed):
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
