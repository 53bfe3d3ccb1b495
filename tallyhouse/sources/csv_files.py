"""Read and write feeds as CSV files with headers, in a format that round-trips losslessly."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.operators.frames import union_by_name
from tallyhouse.sources import files
from tallyhouse.sources.feeds import RAW_PRICE, Feed

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
    "enableDateTimeParsingFallback": False,
}

# Plain decimal notation within the scale of RAW_PRICE, so the cast never rounds.
_PRICE_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,4})?\z"

# Multiline CSV is not splittable, so one task reads a whole file. This keeps files near 128 MB.
RECORDS_PER_FILE = 1_000_000


def export_feed(raw_df: DataFrame, feed: Feed, folder: str) -> str:
    """Write a feed to its own subdirectory of ``folder``, replacing the previous export.

    Returns the subdirectory. Empty strings are written as nulls, and timestamps to the second. The
    previous export stays in place until the new one is complete, then is archived in ``_earlier``.
    """
    spark = raw_df.sparkSession
    export_id = f"{feed.raw_table}-{uuid4().hex}"
    target = f"{folder}/{feed.raw_table}"
    staging_path = f"{folder}/_draft-{export_id}"
    (
        raw_df.select(*feed.columns)
        .write.options(
            **_DIALECT, emptyValue="", lineSep="\n", maxRecordsPerFile=RECORDS_PER_FILE
        )
        .csv(staging_path)
    )
    if files.exists(spark, target):
        files.move(spark, target, f"{folder}/_earlier/{export_id}")
    files.move(spark, staging_path, target)
    return target


def read_feed(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read a feed from a CSV file or directory.

    Any header mismatch, unparseable value or unclosed quote fails the job with an error that
    names the file.
    """
    lines = _read_lines_to_validate(spark.read, feed, path)
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    # In a well-formed file, lines with an odd quote count come in opening and closing pairs.
    quote_check = (
        lines.filter(_check_header_case(feed) | (quote_count % 2 == 1))
        .groupBy("file")
        .count()
        .agg(
            F.count(
                F.when(
                    F.col("count") % 2 == 1,
                    _raise_file_error("a quote is never closed"),
                )
            )
        )
    )
    return (
        _read_records(spark.read, feed, path)
        .filter(quote_check.scalar() == 0)
        .drop("file")
    )


def stream_feed(spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
    """Stream CSV files recursively from ``folder``; the streaming version of ``read_feed``.

    A stream cannot count quotes per file. The parser only accepts an unclosed quote in a record's
    last field, which then extends to the end of the file. To detect this, that field must not end
    in a newline or contain a line with as many commas as a full record.
    """
    has_unclosed_quote = F.col(feed.columns[-1]).rlike(
        rf"\n(\z|([^,\n]*,){{{len(feed.columns) - 1}}})"
    )
    records = _read_records(files.file_stream(spark), feed, folder)
    validated = records.filter(
        F.when(
            has_unclosed_quote, _raise_file_error("a quote is never closed")
        ).otherwise(True)
    )
    header_check = _read_lines_to_validate(
        files.file_stream(spark), feed, folder
    ).filter(_check_header_case(feed))
    return union_by_name([validated, header_check.select("file")]).drop("file")


def read_feed_files(
    spark: SparkSession, feed: Feed, paths: Sequence[str], feed_format: str
) -> DataFrame:
    """Read a feed from CSV or Parquet files. Parquet rows include ``loaded_at``, null if absent."""
    if feed_format == "csv":
        return union_by_name(read_feed(spark, feed, path) for path in paths)
    return spark.read.schema(feed.updates_schema).parquet(*paths)


def _raise_file_error(message: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"{message} in "), F.col("file")))


def _check_header_case(feed: Feed) -> Column:
    """Raise on a header case mismatch, which Spark accepts; evaluate to false for other lines."""
    header = ",".join(feed.columns)
    line = F.replace("value", F.lit('"'))
    matches_ignoring_case = (F.octet_length(line) == len(header)) & (
        F.lower(line) == header
    )
    return F.when(
        matches_ignoring_case & (line != header),
        _raise_file_error("the header is wrong"),
    ).otherwise(False)


def _read_lines_to_validate(
    reader: DataFrameReader | DataStreamReader, feed: Feed, path: str
) -> DataFrame:
    """Read lines that contain a quote or match the header's length, with their source ``file``."""
    line = F.col("value")
    header = ",".join(feed.columns)
    lines = reader.text(path).withColumn("file", F.col("_metadata.file_path"))
    return lines.filter(line.contains('"') | (F.octet_length(line) == len(header)))


def _read_records(
    reader: DataFrameReader | DataStreamReader, feed: Feed, path: str
) -> DataFrame:
    # Spark's CSV reader accepts "12,50" and "1e3" as decimals, so read the price as a string.
    price_column = feed.raw_name("unit_price")
    read_schema = StructType(
        [
            (
                StructField(price_column, StringType())
                if field.name == price_column
                else field
            )
            for field in feed.schema
        ]
    )
    price_check = F.when(
        ~F.col(price_column).rlike(_PRICE_PATTERN),
        _raise_file_error(f"{price_column} is unreadable"),
    )
    return (
        reader.options(**READ_OPTIONS)
        .csv(path, read_schema)
        .withColumn("file", F.col("_metadata.file_path"))
        .withColumn(
            price_column, price_check.otherwise(F.col(price_column).cast(RAW_PRICE))
        )
    )
