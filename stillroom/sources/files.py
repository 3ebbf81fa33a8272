"""Small-file I/O and scratch storage using the session's Hadoop file systems."""

from __future__ import annotations

import hashlib
import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Matches a leading dot, path separators, percent signs, glob characters and control characters.
_UNSAFE_NAME_PATTERN = re.compile(r"^\.|[/\\:%*?\[\]{}\x00-\x1f]")


def _resolve_filesystem(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves the same way on every node."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def matches_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the paths that match a glob pattern, in descending name order."""
    file_system, hadoop_path = _resolve_filesystem(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or []
    for i in reversed(range(len(statuses))):
        yield statuses[i].getPath().toString()


def sanitize_file_name(name: str) -> str:
    """Percent-encode unsafe characters in a file name to prevent path traversal."""
    return _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name) or "%"


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating its parent directory if needed."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(content)


def _serialize_json(document: Any) -> bytes:
    return (
        f"{json.dumps(document, indent=2, ensure_ascii=False, default=str)}\n".encode()
    )


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a report, index or manifest as one JSON document."""
    write_bytes(spark, path, _serialize_json(document))


def replace_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write JSON via a temporary file and rename, for paths with concurrent readers or writers."""
    file_system, target = _resolve_filesystem(spark, path)
    if file_system.getUri().getScheme() == "file":
        # Skip the checksum file, which could not be renamed atomically with the data file.
        file_system = file_system.getRawFileSystem()
    temp_path = _resolve_filesystem(spark, f"{path}.{uuid.uuid4().hex}")[1]
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(_serialize_json(document))
    if not file_system.rename(temp_path, target):
        rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
        file_context = file_context_cls.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        file_context.rename(temp_path, target, rename_options)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read one JSON document."""
    return json.loads(read_bytes(spark, path))


def write_small_table(spark: SparkSession, path: str, table: pa.Table) -> None:
    """Write an in-memory Arrow table, such as model parameters, as a single Parquet file."""
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer)
    write_bytes(spark, path, buffer.getvalue().to_pybytes())


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or directory to a path that does not exist yet."""
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
        *_resolve_filesystem(spark, source),
        *_resolve_filesystem(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def digest(spark: SparkSession, path: str) -> str:
    """Return a SHA-256 content hash of a file or all files under a directory, read on executors."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    file_hashes = sorted(
        row[0] for row in files_df.selectExpr("sha2(content, 256)").collect()
    )
    return hashlib.sha256("".join(file_hashes).encode()).hexdigest()


def claim(spark: SparkSession, own: str, target: str) -> str:
    """Rename this run's directory ``own`` unless ``target`` exists, and return its resulting path."""
    file_system, hadoop_path = _resolve_filesystem(spark, own)
    if exists(spark, target) or not file_system.rename(
        hadoop_path, _resolve_filesystem(spark, target)[1]
    ):
        return own
    # If the target was created concurrently, Hadoop moves the source directory inside it.
    nested_path = f"{target}/{hadoop_path.getName()}"
    return nested_path if exists(spark, nested_path) else target


def delete_unpublished_dir(spark: SparkSession, own: str) -> None:
    """Delete a directory that this run created and never made visible to readers."""
    file_system, hadoop_path = _resolve_filesystem(spark, own)
    file_system.delete(hadoop_path, True)


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave that setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="stillroom-"))
    return sc.getCheckpointDir()


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(
    rows: DataFrame, partition_by: list[str] | None = None
) -> DataFrame:
    """Materialize a DataFrame as compressed Parquet. Prefer to ``checkpoint_df`` for wide or large rows."""
    spark = rows.sparkSession
    path = f"{output_dir(spark, None)}/rows"
    rows.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, or a new scratch directory that is deleted on application exit."""
    if out_dir is not None:
        return str(out_dir)
    scratch_dir = f"{checkpoint_root(spark)}/run-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_filesystem(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir
