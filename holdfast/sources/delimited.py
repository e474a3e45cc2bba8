"""Tables published as CSV that round-trips losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter

from holdfast.sources.published import PublishedTable

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class DelimitedTable(PublishedTable):
    """A UTF-8 CSV table with a header and quotes escaped by doubling. Null is an empty field; an empty string is `""`."""

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("csv").options(**_CSV_OPTIONS)

    def _reader(self) -> DataFrameReader:
        # Unquoted empty fields are always null. A random `nullValue` prevents `""` from being read as null too.
        return self.spark.read.format("csv").options(
            **_CSV_OPTIONS,
            multiLine=True,
            mode="FAILFAST",
            enforceSchema=False,
            nullValue=uuid.uuid4().hex,
        )
