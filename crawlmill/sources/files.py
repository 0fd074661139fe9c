"""Directory operations on any file system that Spark supports (local, HDFS, object stores)."""

import uuid

from pyspark.sql import DataFrame, SparkSession

FINISHED_MARKER = "_SUCCESS"


def join_path(folder: str, *parts: str) -> str:
    """Append path segments to a directory or URI, with or without a trailing slash."""
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if none match."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Fails if the target already exists."""
    file_system, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a directory recursively. Use only for temporary directories created by this run."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.delete(hadoop_path, True)


def new_hidden_sibling_path(folder: str) -> str:
    """Return a unique sibling path of ``folder`` that Spark ignores when reading their parent."""
    parent, slash, name = str(folder).rstrip("/").rpartition("/")
    return f"{parent}{slash}_unfinished-{name}-{uuid.uuid4().hex}"


def publish(rows: DataFrame, folder: str, file_format: str = "parquet") -> None:
    """Write to a staging directory, then rename it to ``folder``, which must not exist.

    The ``_SUCCESS`` marker is written last, because object stores rename directories file by file.
    """
    spark = rows.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    staging_dir = new_hidden_sibling_path(folder)
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.save(staging_dir, format=file_format)
    move(spark, staging_dir, folder)
    write_metadata_file(spark, join_path(folder, FINISHED_MARKER), "")


def is_finished(spark: SparkSession, folder: str) -> bool:
    return exists(spark, join_path(folder, FINISHED_MARKER))


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_metadata_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small metadata file. Fails if the file already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
