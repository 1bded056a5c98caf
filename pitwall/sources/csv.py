"""CSV in the source dialect: a header row, double-quoted text with quotes
doubled inside, and backslash-N for NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL_TOKEN = "\\N"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as UTF-8 CSV in the source dialect, replacing earlier output."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", True)
        .option("nullValue", NULL_TOKEN)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def csv_scan(spark: SparkSession, path: str, schema: StructType, multiline: bool = False) -> DataFrame:
    """Read source-dialect CSV with a fixed schema; backslash-N and empty fields are NULL.

    ``multiline`` allows line breaks inside quoted text, at the cost of reading
    each file in one task.
    """
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_TOKEN)
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .option("multiLine", multiline)
        .option("emptyValue", "")
        .csv(path)
    )
    text = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    return rows.withColumns({name: F.nullif(F.col(name), F.lit("")) for name in text}) if text else rows
