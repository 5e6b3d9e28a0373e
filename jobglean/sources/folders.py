"""File system helpers for the cluster's shared checkpoint directory and for versioned tables.

A stored table is never overwritten. Each write goes to the next numbered directory, which is committed once Spark
writes its ``_SUCCESS`` marker, so a job that fails partway leaves the previous version readable. A table supports one
writer at a time. External readers find the current version through a pointer file or at a fixed path.
"""

import re
import tempfile
import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
POINTER_FILE = "_CURRENT"
CURRENT_FOLDER = "current"
_VERSION_DIGITS = 10
_HADOOP_FS_RELATION_CLASS = (
    "org.apache.spark.sql.execution.datasources.HadoopFsRelation"
)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, and see to it that ``checkpoint()`` writes there.

    What lies in it survives the loss of an executor. Only a local session may do without the setting.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="jobglean-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/jobglean-{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Materialize ``df`` as Parquet in a new directory and read it back.

    This truncates lineage like a checkpoint, and also gives downstream plans column pruning and accurate size stats.
    """
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern, on any Hadoop-compatible file system."""
    fs, glob = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(glob) or [])


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def source_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the input files of ``df``, as listed by Spark. Non-file sources count as 0."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    gateway = df.sparkSession.sparkContext._gateway
    nodes = map(leaves.apply, range(leaves.size()))
    relations = [
        node.relation() for node in nodes if node.nodeName() == "LogicalRelation"
    ]
    return sum(
        rel.sizeInBytes()
        for rel in relations
        if is_instance_of(gateway, rel, _HADOOP_FS_RELATION_CLASS)
    )


def next_version(spark: SparkSession, table_dir: str) -> str:
    """Return the directory for a table's next version, skipping numbers used by failed writes."""
    version_dirs = glob_paths(spark, table_dir, "[0-9]" * _VERSION_DIGITS + "*")
    latest = (
        int(version_dirs[-1].rpartition("/")[2][:_VERSION_DIGITS])
        if version_dirs
        else 0
    )
    return f"{table_dir}/{latest + 1:0{_VERSION_DIGITS}d}"


def list_committed_versions(
    spark: SparkSession, table_dir: str, last_part: str = ""
) -> list[str]:
    """List the directories of a table's committed versions, oldest first.

    If a version consists of several subdirectories, ``last_part`` names the one that is written last.
    """
    marker = f"/{last_part}/_SUCCESS" if last_part else "/_SUCCESS"
    return [
        path.removesuffix(marker)
        for path in glob_paths(spark, table_dir, f"[0-9]*{marker}")
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, destination = _get_fs_and_path(spark, target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(
        _get_fs_and_path(spark, source)[1], destination
    ):
        raise OSError(f"Could not move {source} to {target}.")


def _pointer(spark: SparkSession, table_dir: str) -> tuple[JavaObject, JavaObject]:
    """Return the pointer file's raw file system and path, since one rename cannot also replace a checksum file."""
    fs, path = _get_fs_and_path(spark, f"{table_dir}/{POINTER_FILE}")
    if is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    ):
        return fs.getRawFileSystem(), path
    return fs, path


def point_to(spark: SparkSession, table_dir: str, paths: list[str]) -> None:
    """Write a table's current paths, one per line, to its ``_CURRENT`` file.

    The list is written to a temporary file and renamed into place, so readers never see a partial update.
    """
    fs, pointer = _pointer(spark, table_dir)
    temp_path = pointer.suffix(f".{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write("".join(f"{path}\n" for path in paths).encode())
    finally:
        stream.close()
    # A POSIX rename overwrites its target. HDFS and object stores need the explicit OVERWRITE option.
    if not fs.rename(temp_path, pointer):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            fs.getUri(), spark._jsc.hadoopConfiguration()
        )
        file_context.rename(temp_path, pointer, options)


def read_current_pointer(spark: SparkSession, table_dir: str) -> list[str]:
    """Return the paths in a table's ``_CURRENT`` file, or an empty list if the file does not exist."""
    fs, pointer = _pointer(spark, table_dir)
    if not fs.exists(pointer):
        return []
    stream = fs.open(pointer)
    try:
        return stream.readAllBytes().decode().split("\n")[:-1]
    finally:
        stream.close()


def _find_backup_version(spark: SparkSession, table_dir: str) -> list[str]:
    """Return the latest superseded version if ``current`` is missing, otherwise an empty list."""
    is_current_missing = not glob_paths(spark, table_dir, CURRENT_FOLDER)
    return (
        list_committed_versions(spark, f"{table_dir}/_superseded")[-1:]
        if is_current_missing
        else []
    )


def restore_published(spark: SparkSession, table_dir: str) -> None:
    """Roll back to the previous version if a publish was interrupted between its two renames."""
    for folder in _find_backup_version(spark, table_dir):
        move(spark, folder, f"{table_dir}/{CURRENT_FOLDER}")


def publish(spark: SparkSession, table_dir: str, write: Callable[[str], None]) -> None:
    """Call ``write`` with a staging directory and replace ``<table_dir>/current`` with its output.

    The new version is fully written under ``_staged``. One rename then archives the old version in ``_superseded``,
    and a second moves the new one into place. Where directory renames are atomic, the fixed path never exposes
    partial or mixed data, but it is briefly absent between the two renames.
    """
    staging_dir = next_version(spark, f"{table_dir}/_staged")
    current_dir = f"{table_dir}/{CURRENT_FOLDER}"
    try:
        write(staging_dir)
        if glob_paths(spark, table_dir, CURRENT_FOLDER):
            move(spark, current_dir, next_version(spark, f"{table_dir}/_superseded"))
        move(spark, staging_dir, current_dir)
    finally:
        restore_published(spark, table_dir)
    point_to(spark, table_dir, [qualify_path(spark, current_dir)])


def list_published_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """Return the paths in ``_CURRENT``, or the previous version if a publish is between its two renames."""
    return _find_backup_version(spark, table_dir) or read_current_pointer(
        spark, table_dir
    )


def publish_partitions(
    spark: SparkSession, table_dir: str, write: Callable[[str], None]
) -> list[str]:
    """Replace the partitions of ``<table_dir>/current`` that ``write`` produces, and return all partition paths.

    A partition is a subdirectory named ``column=value``. New partitions are fully written to a version directory, then
    each is swapped in with two renames, as in ``publish``. Partitions left in a committed version directory are still
    unpublished, so the next call completes an interrupted publish before starting its own.
    """
    current_dir = f"{table_dir}/{CURRENT_FOLDER}"

    def promote_committed_partitions() -> list[str]:
        committed_versions = set(list_committed_versions(spark, table_dir))
        for staged_partition in glob_paths(spark, table_dir, "[0-9]*/*=*"):
            version, _, name = staged_partition.rpartition("/")
            if version not in committed_versions:
                continue
            if glob_paths(spark, current_dir, escape_glob(name)):
                move(
                    spark,
                    f"{current_dir}/{name}",
                    f"{table_dir}/_superseded/{version.rpartition('/')[2]}/{name}",
                )
            move(spark, staged_partition, f"{current_dir}/{name}")
        partitions = glob_paths(spark, current_dir, "*=*")
        point_to(spark, table_dir, partitions)
        return partitions

    promote_committed_partitions()
    write(next_version(spark, table_dir))
    return promote_committed_partitions()
