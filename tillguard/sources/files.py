"""File sources and sinks: header CSV and JSON records on any Hadoop URI,
always with a declared schema on the way in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import TRANSACTIONS

CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# quotes are doubled, times are UTC and ids keep their blanks, so that reading gives back what was written
CSV_OPTIONS = {"header": True, "escape": '"', "timeZone": "UTC", "timestampFormat": CSV_TIMESTAMP,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
JSON_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000, compression: str = "none") -> None:
    """Write a header CSV (no index column) to a new path; timestamps keep
    microseconds and text keeps its blanks (ids like 'C012 ' are distinct
    cashiers).  An existing path is an error, never replaced.  Files are bounded,
    since each is read by one task, and may be compressed (``gzip``) for the same reason."""
    (df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).options(**CSV_OPTIONS)
     .csv(path, compression=compression))


def read_csv(spark: SparkSession, path: str, schema: T.StructType = TRANSACTIONS) -> DataFrame:
    """Read a header CSV with a declared schema; malformed rows fail the read
    instead of turning into NULLs.  Columns that the header lacks are left out.

    Only an unquoted empty field is null, a quoted one is empty text: the null
    marker is a text that no field holds.  Quoted fields may span lines, so
    each file is read by one task."""
    reader = spark.read.options(**CSV_OPTIONS)
    kinds = {f.name: f.dataType for f in schema}
    found = T.StructType([T.StructField(c, kinds.get(c, T.StringType())) for c in reader.csv(path).columns])
    rows = (reader.schema(found).option("mode", "FAILFAST").option("multiLine", True)
            .option("nullValue", "\x00null\x00").option("emptyValue", "").csv(path))
    return rows.select(*[c for c in kinds if c in found.names])


def write_json_records(df: DataFrame, path: str, ts_columns=("timestamp",), rows_per_file: int = 250_000,
                       compression: str = "none") -> None:
    """Write JSON Lines records with timestamps cut to whole-second text to a
    new path.  One record per line (not one array), so the output splits
    across tasks; files are bounded, since one task reads a compressed (``gzip``)
    file.  An existing path is an error, never replaced."""
    out = df.withColumns({c: F.date_format(F.col(c), JSON_TIMESTAMP) for c in ts_columns
                          if c in df.columns})
    out.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).json(path, compression=compression)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType = TRANSACTIONS,
                      multi_line: bool = False) -> DataFrame:
    """Read JSON records (JSON Lines, or a pretty-printed array with
    ``multi_line``) with a declared schema; timestamps are whole-second text."""
    return (spark.read.schema(schema).option("multiLine", multi_line)
            .option("timestampFormat", JSON_TIMESTAMP).json(path))
