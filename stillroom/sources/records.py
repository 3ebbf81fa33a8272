"""Read and write CSV and JSON records with options that round-trip every value unchanged."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    "csv": _CSV_OPTIONS,
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
}
# An empty CSV cell is always null. A sentinel nullValue keeps a quoted "" as an empty string.
READ_OPTIONS = {
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\uffff"},
    "json": _TIMESTAMP_OPTIONS,
}


def _infer_format(path: str) -> str:
    return "json" if path.lower().endswith(".json") else "csv"


def write_records(df: DataFrame, path: str) -> None:
    """Write records as JSON if the path ends in ``.json``, otherwise CSV. The path must not exist."""
    file_format = _infer_format(path)
    with exact_names(df.sparkSession, df.columns):
        df.write.save(path, file_format, **WRITE_OPTIONS[file_format])


def read_records(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read records written by ``write_records``."""
    file_format = _infer_format(path)
    return spark.read.load(path, file_format, schema, **READ_OPTIONS[file_format])


@contextmanager
def exact_names(spark: SparkSession, columns: Sequence[str]) -> Iterator[None]:
    """Temporarily enable case sensitivity if any column names differ only in case."""
    if len({name.lower() for name in columns}) == len(columns):
        yield
        return
    previous_setting = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous_setting)
