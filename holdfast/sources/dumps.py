"""Strict parsing and exactly-once loading of transaction text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.skew import find_hot_keys, salted_join
from holdfast.session import run_concurrently
from holdfast.sources.stored import VersionedTable
from holdfast.sources.tables import MONEY

HEADER = "LCTN_ID,TRAN_DT,TRAN_AM"

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"

# Field name -> (data type, validation regex, null markers).
_FIELDS = {
    "lctn_id": ("bigint", r"[0-9]{1,18}", [""]),
    "tran_dt": ("timestamp_ntz", f"{_DATE}( {_TIME_OF_DAY})?", [""]),
    "tran_am": (MONEY, r"-?[0-9]{1,16}(\.[0-9]{1,2})?", ["", "NaN"]),
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines, skipping blanks and headers, and set `verdict` to 'ok' or the first validation failure.

    Each valid field is cast to its data type. The regexes are stricter than Spark's casts, and the
    cast then rejects invalid calendar dates.
    """
    line, fields = F.col("raw_line"), F.col("fields")
    parsed_columns = {}
    validation_result = F.when(F.size(fields) != len(_FIELDS), "field_count")
    for position, (name, (data_type, pattern, null_markers)) in enumerate(
        _FIELDS.items()
    ):
        raw_value = F.trim(F.get(fields, position))
        parsed_columns[name] = F.when(
            raw_value.rlike(rf"\A{pattern}\z"), raw_value.try_cast(data_type)
        )
        validation_result = validation_result.when(
            F.isnull(name) & ~raw_value.isin(null_markers), name
        )
    return (
        lines.where((F.trim(line) != "") & (line != HEADER))
        .withColumn("fields", F.split(line, ","))
        .withColumns(parsed_columns)
        .select(
            "line_id",
            "file_name",
            validation_result.otherwise("ok").alias("verdict"),
            *_FIELDS,
            "raw_line",
        )
    )


class DumpLoader:
    """Loads export files into `<output_dir>/transactions` and `<output_dir>/quarantine`.

    Loads are idempotent because each table skips files it has already ingested. If a load fails after writing
    only one of the two tables, rerunning it completes the other.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.transactions = VersionedTable(spark, f"{output_dir}/transactions")
        self.quarantine = VersionedTable(spark, f"{output_dir}/quarantine")

    def load(self, lines: DataFrame) -> DumpLoader:
        """Ingest complete files, given as rows of `line_id`, `file_name` and `raw_line`."""
        valid_df = parse_lines(_exclude_loaded_files(self.transactions, lines)).where(
            "verdict = 'ok'"
        )
        invalid_df = parse_lines(_exclude_loaded_files(self.quarantine, lines)).where(
            "verdict != 'ok'"
        )
        run_concurrently(
            lines.sparkSession,
            lambda: self.transactions.append(valid_df.drop("verdict", "raw_line")),
            lambda: self.quarantine.append(invalid_df.drop(*_FIELDS)),
        )
        return self

    def verdicts(self) -> DataFrame:
        """Return the validation result of every loaded line, with parsed values for valid lines."""
        valid_df = self.transactions.read().select(
            "line_id", "file_name", F.lit("ok").alias("verdict"), *_FIELDS
        )
        return valid_df.unionByName(
            self.quarantine.read().drop("raw_line"), allowMissingColumns=True
        )


def _exclude_loaded_files(table: VersionedTable, lines: DataFrame) -> DataFrame:
    if not table.exists():
        return lines
    loaded_files = table.read().select("file_name").distinct()
    return salted_join(
        lines, loaded_files, "file_name", find_hot_keys(lines, "file_name"), "left_anti"
    )
