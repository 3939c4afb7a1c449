"""File utilities for any Hadoop-compatible file system that the cluster can access."""

import re
from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

MAX_OPEN_FILES = 32


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str):
    filesystem, hadoop_path = _resolve_path(spark, pattern)
    return filesystem.globStatus(hadoop_path) or []


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path matches literally. Spark treats every input path as a glob."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def count_matches(spark: SparkSession, pattern: str) -> int:
    return len(_glob_status(spark, pattern))


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    return [status.getPath().toString() for status in _glob_status(spark, pattern)]


def exists(spark: SparkSession, path: str) -> bool:
    return count_matches(spark, path) > 0


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.isFile(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")


def require_files(spark: SparkSession, path: str) -> None:
    """Fail on a missing path or empty directory, so that valid results are not overwritten when input is late."""
    require_path(spark, path)
    filesystem, hadoop_path = _resolve_path(spark, path)
    if filesystem.isDirectory(hadoop_path) and not exists(spark, f"{path}/[!_.]*"):
        raise FileNotFoundError(f"there are no files in {path}")


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI without a trailing slash, matching Spark's file metadata."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    _, qualified_path = _resolve_path(
        spark, filesystem.makeQualified(hadoop_path).toString()
    )
    return qualified_path.toUri().toString().rstrip("/")


def is_subpath(spark: SparkSession, path: str, parent_dir: str) -> bool:
    """Return whether ``path`` equals ``parent_dir`` or is nested under it."""
    return f"{absolute_uri(spark, path)}/".startswith(
        f"{absolute_uri(spark, parent_dir)}/"
    )


def group_files_by_header(
    spark: SparkSession, uris: Iterable[str]
) -> dict[str, list[str]]:
    """Group text files by their first line, skipping empty files. URIs are returned in ``absolute_uri`` format.

    Like listing the files, this costs one request per file. A Spark scan cannot stop after each file's first line.
    """
    uri_cls = getattr(spark._jvm, "java.net.URI")
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    split_cls = getattr(spark._jvm, "org.apache.hadoop.mapred.FileSplit")
    reader_cls = getattr(spark._jvm, "org.apache.hadoop.mapred.LineRecordReader")
    job_conf = getattr(spark._jvm, "org.apache.hadoop.mapred.JobConf")(
        spark._jsc.hadoopConfiguration()
    )

    def read_header(uri: str) -> tuple[str | None, str]:
        hadoop_path = path_cls(path_cls(uri_cls(uri)).toString())
        reader = reader_cls(job_conf, split_cls(hadoop_path, 0, 2**62, job_conf))
        try:
            line = reader.createValue()
            return (
                line.toString() if reader.next(reader.createKey(), line) else None
            ), hadoop_path.toUri().toString()
        finally:
            reader.close()

    files_by_header = defaultdict(list)
    with ThreadPoolExecutor(MAX_OPEN_FILES) as pool:
        for header, file in pool.map(read_header, sorted(uris)):
            files_by_header[header].append(file)
    return {
        header: files for header, files in files_by_header.items() if header is not None
    }


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Creation is atomic, so the file can mark a step as complete."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.create(hadoop_path, True).close()


class OwnedDirectory:
    """A directory created by this process and therefore safe to delete. Creation fails if the path already exists."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._filesystem, self._location = _resolve_path(spark, path)
        if self._filesystem.exists(self._location):
            raise FileExistsError(path)
        self._filesystem.mkdirs(self._location)

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._filesystem.deleteOnExit(self._location)
