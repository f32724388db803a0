"""Read and write small files and JSON documents on any Hadoop-compatible file system."""

import json
import threading
import uuid
from collections.abc import Sequence
from contextlib import closing
from pathlib import Path

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_local_path(spark: SparkSession, path: str) -> Path | None:
    """Return ``path`` as a local path, or None if it is on remote storage such as HDFS or S3."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files at or under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def find_unexpected_entry(
    spark: SparkSession, path: str, prefixes: Sequence[str]
) -> str | None:
    """Return the first entry name in ``path`` that starts with none of ``prefixes``, or None."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    names = (entry.getPath().getName() for entry in entries)
    return next((name for name in names if not name.startswith(tuple(prefixes))), None)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse the JSON document at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Atomically write a new JSON document. Fail if ``path`` already exists."""
    write_bytes(spark, path, json.dumps(document, indent=1).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically write a new file. Fail if ``path`` already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


class Journal:
    """An append-only directory of JSON records numbered from 1. Only one process may write at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._lock = threading.RLock()
        fs, hadoop_path = _get_fs_and_path(spark, path)
        self._count = len(fs.globStatus(hadoop_path.suffix("/*.json")) or ())

    def __len__(self) -> int:
        """Return the current record count, checking only for new records to avoid a full listing."""
        with self._lock:
            while exists(self._spark, self._file(self._count + 1)):
                self._count += 1
            return self._count

    def record(self, sequence_number: int) -> dict:
        """Read the record with the given sequence number."""
        return read_json(self._spark, self._file(sequence_number))

    def records(self) -> list[dict]:
        """Return all records, oldest first."""
        return [
            self.record(sequence_number) for sequence_number in range(1, len(self) + 1)
        ]

    def latest(self) -> dict | None:
        """Return the latest record, or None if the journal is empty."""
        count = len(self)
        return self.record(count) if count else None

    def append(self, record: dict) -> None:
        """Append a record with the next sequence number."""
        with self._lock:
            write_json(self._spark, self._file(len(self) + 1), record)

    def _file(self, sequence_number: int) -> str:
        return f"{self._path}/{sequence_number:010d}.json"


def _get_fs_and_path(spark: SparkSession, path: str):
    """Get the Hadoop ``FileSystem`` and ``Path`` via Py4J, since PySpark has no wrapper for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
