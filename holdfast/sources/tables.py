"""Schemas, schema validation and Parquet readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from holdfast.sources.files import Folder
from holdfast.sources.published import read_published

KEY = "key"
MONEY = "decimal(18,2)"

# The table that training jobs publish models to and scoring jobs load them from.
MODEL_TABLE = "ensemble_nodes"

TRANSACTIONS = {"lctn_id": KEY, "tran_dt": "timestamp_ntz", "tran_am": MONEY}
LOADED_TRANSACTIONS = {**TRANSACTIONS, "loaded_at": "timestamp_ntz"}
STATUS = {
    "merchant_id": KEY,
    "merchant_name": "string",
    "churn_status": "string",
    "churned_date": "date",
}
STATUS_UPDATES = {
    "update_id": "bigint",
    "changed_at": "timestamp_ntz",
    "change_kind": "string",
    **STATUS,
}
DUMP_LINES = {"line_id": "bigint", "file_name": "string", "raw_line": "string"}
PREDICTIONS = {
    "lctn_id": KEY,
    "run_date": "date",
    "model_name": "string",
    "eval_set": "string",
    "label": "int",
    "score": "double",
}
NODES = {
    "node_id": "bigint",
    "model_name": "string",
    "tree_id": "bigint",
    "tree_weight": "double",
    "feature": "string",
    "threshold": "double",
    "left_id": "bigint",
    "right_id": "bigint",
    "cover": "double",
    "gain": "double",
    "leaf_value": "double",
}

_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)
_ACCEPTED_TYPES = {
    KEY: (IntegralType, DecimalType, StringType),
    MONEY: NumericType,
    "int": IntegralType,
    "bigint": IntegralType,
    "double": NumericType,
    "string": StringType,
    "date": _TEMPORAL_TYPES,
    "timestamp_ntz": _TEMPORAL_TYPES,
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def conform_to_schema(df: DataFrame, columns: dict[str, str], table: str) -> DataFrame:
    """Validate and select `columns`, casting them to their declared types. Names are matched case-insensitively.

    Keys may be numeric or strings. Floating-point amounts are rounded to cents, with NaN and infinities
    becoming null. Decimal amounts keep their precision, and `churned_date` keeps its time component if it has one.
    """
    fields = {field.name.lower(): field for field in df.schema}
    errors = []
    for name, dtype in columns.items():
        if name not in fields:
            errors.append(f"{name} is missing")
        elif not isinstance(fields[name].dataType, _ACCEPTED_TYPES[dtype]):
            errors.append(
                f"{name} is {fields[name].dataType.simpleString()}, not usable as {dtype}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.selectExpr(
        *[
            f"{_cast_expr(fields[name], dtype)} AS {name}"
            for name, dtype in columns.items()
        ]
    )


def _cast_expr(field: StructField, dtype: str) -> str:
    column = f"`{field.name}`"
    if dtype == KEY:
        return (
            f"CAST({column} AS BIGINT)"
            if isinstance(field.dataType, IntegralType)
            else column
        )
    if dtype == MONEY and isinstance(field.dataType, DecimalType):
        return column
    if field.name.lower() == "churned_date" and not isinstance(
        field.dataType, DateType
    ):
        return f"CAST({column} AS timestamp_ntz)"
    return f"CAST({column} AS {dtype})"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in `data_dir`, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, columns: dict[str, str]
) -> DataFrame:
    """Read a table and validate its schema. `data_dir` may hold plain Parquet tables or a job's published output."""
    folder = Folder(spark, data_dir)
    if folder.exists(f"{table}.parquet"):
        return conform_to_schema(
            spark.read.parquet(table_path(data_dir, table)), columns, table
        )
    if not folder.exists(table):
        raise FileNotFoundError(f"{table_path(data_dir, table)} does not exist")
    return conform_to_schema(read_published(spark, data_dir, table), columns, table)


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read transactions, one row per payment or refund."""
    return read_table(spark, data_dir, "consolidated_transactions", TRANSACTIONS)


def read_loaded_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read payments and refunds with their ingestion timestamp."""
    return read_table(spark, data_dir, "consolidated_transactions", LOADED_TRANSACTIONS)


def read_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read merchant names and churn labels, without checking for duplicates or conflicts."""
    return read_table(spark, data_dir, "merchant_status", STATUS)


def read_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pending change records for the status table."""
    return read_table(spark, data_dir, "status_updates", STATUS_UPDATES)


def read_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, unparsed lines of transaction exports."""
    return read_table(spark, data_dir, "transaction_dump", DUMP_LINES)


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holdout and out-of-fold scores logged by previous runs."""
    return read_table(spark, data_dir, "prediction_log", PREDICTIONS)


def read_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read saved tree models, one row per node."""
    return read_table(spark, data_dir, MODEL_TABLE, NODES)
