"""CSV sink and source that round-trip a table unchanged.

Text with commas, quotes or line breaks is quoted (quotes inside doubled), white space
is kept on both sides, an empty string is written as a quoted empty field and a null as
an unquoted empty field. The reader's null marker is set to a control character that
differs from the empty string, so the parser's own distinction between the two survives.
Reading uses a declared schema, never inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# Never a field's text: unquoted empty fields are read as null, quoted ones as "".
NULL_MARKER = "\u0000"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as one CSV folder with a header line (rerun replaces it)."""
    df.write.mode("overwrite").options(**OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with a header using the declared schema."""
    return spark.read.options(**OPTIONS, multiLine="true", mode="FAILFAST", emptyValue="",
                              nullValue=NULL_MARKER) \
        .schema(schema).csv(path)
