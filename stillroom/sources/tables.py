"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from stillroom.sources import arrow_files, files

SCHEMAS = {
    "reviews": """review_id bigint, film_id bigint, genre string, split string, label int,
        text string, posted_at timestamp""",
    "teacher_logits": """review_id bigint, checkpoint_name string, logits array<float>,
        scored_at timestamp""",
    "student_scores": """model_id string, review_id bigint, task_type string, score double,
        scored_at timestamp""",
    "scalar_logs": """run_id bigint, tag string, epoch_no int, step_no bigint, scalar_value double,
        logged_at timestamp""",
    "sweep_results": """sweep_id bigint, config_no int, config string, accuracy double,
        precision_1 double, recall_1 double, f1 double, roc_auc double, agreement double,
        true_negatives bigint, false_positives bigint, false_negatives bigint,
        true_positives bigint, training_time double, finished_at timestamp""",
    "run_files": """run_id bigint, file_path string, size_bytes bigint, file_text string,
        modified_at timestamp""",
    "registry_log": """event_id bigint, event_kind string, model_id string, model_type string,
        task_type string, description string, model_path string, vectorizer_path string,
        config_path string, metrics string, created_at timestamp""",
    "stop_words": "word string",
    "word_pieces": "piece_id bigint, piece string, weight_0 double, weight_1 double",
    "piece_vectors": "piece_id bigint, vector array<float>",
    "transformer_weights": "row_id bigint, tensor_name string, row_no int, row_values array<float>",
    "saved_terms": "feature_id bigint, term string, idf double",
    "saved_nodes": """node_id bigint, model_id string, model_type string, task_type string,
        tree_no int, is_leaf boolean, left_id bigint, right_id bigint, feature_id bigint,
        threshold double, impurity double, n_samples bigint, weight double, mean_target double""",
    "saved_weights": "model_id string, task_type string, feature_id bigint, coef double",
}

# Row limit for a vocabulary or model that is collected to the driver and sent to every task.
MAX_MODEL_ROWS = 5_000_000


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema, if any. Raise an error if the table is missing."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def _describe_schema_mismatches(path: str, expected: dict[str, str]) -> str:
    with arrow_files.open_input_file(unquote(path)) as source:
        fields = [field for field in pq.read_schema(source) if field.name in expected]
    actual = {
        field.name: from_arrow_type(field.type).simpleString() for field in fields
    }
    invalid = [name for name, dtype in expected.items() if actual.get(name) != dtype]
    return "; ".join(
        f"{x} is {actual.get(x, 'missing')}, not {expected[x]}" for x in invalid
    )


def read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, validating each Parquet footer against the declared schema on the executors.

    Without this check, Spark would silently read a column missing from a file as nulls.
    """
    df = read_table(spark, data_dir, name)
    expected = dict(df.dtypes)
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(df.inputFiles(), pa.string())})
    )
    check_udf = F.udf(
        lambda path: _describe_schema_mismatches(path, expected)
    ).asNondeterministic()
    invalid_df = paths_df.withColumn("problems", check_udf("path")).where(
        "problems != ''"
    )
    if error := invalid_df.agg(F.min(F.struct("path", "problems"))).first()[0]:
        raise ValueError(
            f"{error.path} does not match the schema of {name}: {error.problems}"
        )
    return df


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist."""
    if files.exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return create_empty_df(spark, SCHEMAS[name])


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table's files as a stream."""
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)


def create_local_df(
    spark: SparkSession, rows: list[dict], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python workers."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(fields)), fields
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    return spark.createDataFrame([], schema).limit(0)


def collect_bounded(
    df: DataFrame, label: str, max_rows: int = MAX_MODEL_ROWS
) -> pa.Table:
    """Collect a DataFrame as an Arrow table, raising ``ValueError`` if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(
            f"more than {max_rows:,} rows of {label}: too many to hold in memory"
        )
    return table
