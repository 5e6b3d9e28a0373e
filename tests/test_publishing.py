"""Tests for the fixed output path and pointer file as seen by external readers, including after a failed publish."""

import json
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from jobglean.schemas import JOB_SCHEMA, JOB_FIELDS, JSON_OPTIONS
from jobglean.sources import folders
from jobglean.sources.storage import publish_jobs, read_current_jobs


def jobs(spark, *titles):
    return spark.createDataFrame([dict(title=title) for title in titles], JOB_SCHEMA)


def read_json_titles(path):
    """Recursively read the JSON files under ``path`` and return their sorted job titles."""
    records = [
        json.loads(line)
        for file in path.rglob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert all(tuple(record) == JOB_FIELDS for record in records)
    return sorted(record["title"] for record in records)


def read_current_titles(spark, jobs_dir):
    return sorted(
        job.title for job in read_current_jobs(spark, str(jobs_dir)).collect()
    )


def test_current_dir_contains_only_latest_non_empty_run(spark, tmp_path):
    assert read_current_titles(spark, tmp_path) == []
    for titles in (["Cook", "Pilot"], ["Bäcker"], []):
        publish_jobs(jobs(spark, *titles), str(tmp_path))
    assert (
        read_json_titles(tmp_path / "current")
        == read_current_titles(spark, tmp_path)
        == ["Bäcker"]
    )
    assert any(
        "Bäcker" in file.read_text("utf-8") for file in tmp_path.glob("current/*.json")
    )
    assert read_json_titles(tmp_path / "_superseded") == ["Cook", "Pilot"]


def test_failed_write_preserves_previous_jobs(spark, tmp_path):
    publish_jobs(jobs(spark, "Cook"), str(tmp_path))
    failing_expr = F.when(F.col("title") == "b", F.raise_error("lost")).otherwise(
        F.col("title")
    )
    with pytest.raises(PySparkException):
        publish_jobs(
            jobs(spark, "a", "b").withColumn("title", failing_expr), str(tmp_path)
        )
    assert (
        read_json_titles(tmp_path / "current")
        == read_current_titles(spark, tmp_path)
        == ["Cook"]
    )


@pytest.mark.parametrize("failing_renames", [{1}, {2}, {2, 3}])
def test_failed_rename_preserves_previous_version(spark, tmp_path, failing_renames):
    publish_jobs(jobs(spark, "Cook"), str(tmp_path))
    original_move, rename_calls = folders.move, []

    def flaky_move(*args):
        rename_calls.append(args)
        if len(rename_calls) in failing_renames:
            raise OSError("The job was killed.")
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(folders, "move", flaky_move)
        publish_jobs(jobs(spark, "Pilot"), str(tmp_path))
    assert read_current_titles(spark, tmp_path) == ["Cook"]
    assert read_json_titles(tmp_path / "current") == (
        [] if 3 in failing_renames else ["Cook"]
    )
    publish_jobs(jobs(spark), str(tmp_path))
    assert read_json_titles(tmp_path / "current") == ["Cook"]


def test_pointer_update_is_atomic(spark, tmp_path):
    path_lists = [[f"/{name}/{i}" for i in range(2000)] for name in ("old", "new")]
    folders.point_to(spark, str(tmp_path), path_lists[0])
    with ThreadPoolExecutor(1) as pool:
        futures = [
            pool.submit(folders.point_to, spark, str(tmp_path), paths)
            for paths in path_lists * 20
        ]
        seen = set()
        while not futures[-1].done():
            seen.add(tuple((tmp_path / "_CURRENT").read_text().splitlines()))
    assert (
        seen == set(map(tuple, path_lists))
        and folders.read_current_pointer(spark, str(tmp_path)) == path_lists[1]
    )
    assert [path.name for path in tmp_path.iterdir()] == ["_CURRENT"]


def test_pointer_is_replaced_when_rename_cannot_overwrite(spark, tmp_path):
    folders.point_to(spark, str(tmp_path), ["old"])
    file_system, pointer = folders._pointer(spark, str(tmp_path))
    mock_hdfs = mock.Mock(wraps=file_system, **{"rename.return_value": False})
    with mock.patch.object(folders, "_pointer", return_value=(mock_hdfs, pointer)):
        folders.point_to(spark, str(tmp_path), ["new"])
    assert folders.read_current_pointer(spark, str(tmp_path)) == ["new"]


@pytest.mark.parametrize("failing_rename", [1, 2, 3, 4])
def test_interrupted_publish_leaves_no_partial_partitions_and_resumes(
    spark, tmp_path, failing_rename
):
    def publish(*titles):
        writer = (
            jobs(spark, *titles)
            .withColumn("letter", F.substring("title", 1, 1))
            .write.partitionBy("letter")
        )
        return folders.publish_partitions(
            spark, str(tmp_path), writer.options(**JSON_OPTIONS).json
        )

    def read_partitions():
        return [
            read_json_titles(tmp_path / f"current/letter={letter}") for letter in "abc"
        ]

    publish("a1", "a2", "b1", "c1")
    original_move = folders.move
    rename_counter = count(1)

    def flaky_move(*args):
        if next(rename_counter) == failing_rename:
            raise OSError("The job was killed.")
        original_move(*args)

    with mock.patch.object(folders, "move", flaky_move), pytest.raises(OSError):
        publish("a3", "b2", "b3")
    old = [["a1", "a2"], ["b1"], ["c1"]]
    new = [["a3"], ["b2", "b3"], ["c1"]]
    assert all(
        actual in (before, after, [])
        for actual, before, after in zip(read_partitions(), old, new)
    )

    assert (
        publish() == folders.read_current_pointer(spark, str(tmp_path))
        and read_partitions() == new
    )
    assert read_json_titles(tmp_path / "_superseded") == ["a1", "a2", "b1"]
