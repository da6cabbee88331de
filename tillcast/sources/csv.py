"""CSV sheets: export, scan and landing as bronze Parquet."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import BRONZE_SCHEMA

log = logging.getLogger(__name__)

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# The declared CSV schema of a sheet: timestamps are read as wall-clock
# times without a zone.
CSV_SHEET_SCHEMA = BRONZE_SCHEMA

#: Rows in one exported file at most: a file whose fields hold line breaks is read by one task.
FILE_ROWS = 1_000_000

_FIELD = r'(?:"(?:[^"\r]++|"")*+"|[^",\r]*+)'
#: A text line that is a row of its own, whatever quotes it holds.
_WHOLE_ROW = rf"^(?![^\S\r]+\r?$){_FIELD}(?:,{_FIELD})*+\r?$"


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as comma-separated files with a header, replacing ``path``.

    NULL is an empty field; fields are quoted where needed and keep their
    blanks; timestamps use ``yyyy-MM-dd HH:mm:ss``.  By default every task
    writes its own part files (each with the header, none over ``FILE_ROWS`` rows), so
    export and scan scale with the cluster; ``single_file`` funnels the rows through one task to
    produce one file, as a workbook export is, and suits small tables only.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("maxRecordsPerFile", 0 if single_file else FILE_ROWS)
     .option("header", True).option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("quote", '"').option("escape", '"')
     .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
     .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
     .csv(path))


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether some row of a CSV may go on after the end of its text line."""
    line = F.col("value")
    lines = spark.read.option("lineSep", "\n").text(path).select("value")
    return not lines.filter(line.rlike(r'["\r]|^\s+$') & ~line.rlike(_WHOLE_ROW)).isEmpty()


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             line_breaks: bool | None = None) -> DataFrame:
    """Read a CSV with a header.

    With ``schema`` the types are declared; without it they are inferred
    from the text, which costs an extra pass over the file.  A schema with a
    string column ``_corrupt_record`` receives the text of rows that do not fit it.

    Fields may hold doubled quotes, commas and line breaks.  Where no field holds a line
    break, many tasks share a large file; otherwise one task reads a whole file.  A first
    pass over the text finds out which, unless ``line_breaks`` tells.
    """
    if line_breaks is None:
        line_breaks = has_line_breaks(spark, path)
    reader = (spark.read.option("header", True).option("mode", "PERMISSIVE")
              .option("quote", '"').option("escape", '"').option("multiLine", line_breaks)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
              .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT))
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def ingest_bronze(spark: SparkSession, csv_path: str, bronze_path: str,
                  schema: T.StructType = CSV_SHEET_SCHEMA, line_breaks: bool | None = None) -> int:
    """Land one sheet's CSV unchanged as a bronze Parquet table, overwriting.

    Values are not cleaned.  Returns the number of rows written, taken from
    the write itself through ``observe``.  Rows that do not fit the schema keep
    what could be read.  Their text is stored beside the table, as ``<bronze_path>_unreadable``,
    and a warning tells how many there are.
    """
    from pyspark.sql import Observation

    obs = Observation("bronze")
    checked = T.StructType([*schema.fields, T.StructField("_corrupt_record", T.StringType())])
    rows = csv_scan(spark, csv_path, checked, line_breaks)
    df = rows.observe(
        obs, F.count(F.lit(1)).alias("rows"), F.count("_corrupt_record").alias("unreadable"))
    df.drop("_corrupt_record").write.mode("overwrite").parquet(bronze_path)
    unreadable = spark.createDataFrame([], checked)
    if obs.get["unreadable"]:
        log.warning("%s rows of %s do not fit the schema", obs.get["unreadable"], csv_path)
        unreadable = rows.filter(F.col("_corrupt_record").isNotNull())
    unreadable.withColumnRenamed("_corrupt_record", "line").write.mode("overwrite").parquet(f"{bronze_path}_unreadable")
    return int(obs.get["rows"])
