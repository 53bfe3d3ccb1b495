"""Validate incoming CSV files line by line, so one malformed line does not fail a whole file.

The input has one row per line: ``file_name``, ``line_no`` (1-based) and ``line``. A file's
top-level directory, ``web/`` or ``pos/``, determines its feed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType, TimestampNTZType

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.feeds import FEEDS, RAW_PRICE, Feed
from tallyhouse.sources.files import resolve_hadoop_path
from tallyhouse.sources.scratch import checkpoint

REFUSED_FILE = "refused_file"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# An RFC 4180 field. Possessive quantifiers avoid a backtracking stack on long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'

# Required format for non-empty fields, by type. A matching value must also cast successfully.
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    DateType(): _DATE_PATTERN,
    TimestampNTZType(): _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
    IntegerType(): "-?[0-9]{1,9}",
    RAW_PRICE: r"-?[0-9]{1,9}(\.[0-9]{1,4})?",
}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` as numbered lines, with their relative file paths.

    Large files are split into blocks across tasks. Each task numbers its own lines, which are then
    offset by the line counts of the preceding blocks.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    prefix = fs.makeQualified(hadoop_path).toUri().getRawPath()
    path = F.regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?", "")
    relative_path = F.url_decode(
        F.replace(F.substr(path, F.lit(len(prefix) + 2)), F.lit("+"), F.lit("%2B"))
    )
    lines = checkpoint(
        spark.read.text(folder, recursiveFileLookup=True).select(
            relative_path.alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    )
    blocks = lines.groupBy("file_name", "block").agg(
        F.min("serial").alias("first_serial"), F.count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offset = cumulative_lines - F.col("lines") - F.col("first_serial") + 1
    offsets = blocks.select("file_name", "block", offset.alias("shift"))
    return lines.join(offsets, ["file_name", "block"]).select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line"
    )


def belongs_to_feed(feed: Feed) -> Column:
    """Check whether a line comes from one of the feed's files."""
    return F.col("file_name").startswith(f"{feed.name}/")


def is_header(feed: Feed) -> Column:
    """Check whether a line is a valid header at the start of one of the feed's files."""
    header = ",".join(feed.columns)
    is_first_line = belongs_to_feed(feed) & (F.col("line_no") == 1)
    return is_first_line & F.col("line").isin(header, _BYTE_ORDER_MARK + header)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields; return null if its quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"{_FIELD_PATTERN},")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\z"),
        F.transform(quoted_fields, _unquote),
    )


def _cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``; return null if it is empty or invalid for that type."""
    if data_type not in _TYPE_PATTERNS:
        return F.when(text != "", text)
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def parse_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each line into the feed's twelve typed columns, with a ``reason`` if malformed."""
    line, fields = F.col("line"), F.col("_fields")
    raw_values = {name: F.get(fields, index) for index, name in enumerate(feed.columns)}
    reason = (
        F.when(line == "", "blank_line")
        .when(line == ",".join(feed.columns), "repeated_header")
        .when(fields.isNull(), "bad_quoting")
        .when(F.size(fields) != len(feed.columns), "wrong_field_count")
    )
    for name in (
        field.name for field in feed.schema if field.dataType in _TYPE_PATTERNS
    ):
        reason = reason.when(
            F.col(name).isNull() & (raw_values[name] != ""), f"bad_{name}"
        )
    return (
        lines.withColumn("_fields", _split_fields(line))
        .withColumns(
            {
                field.name: _cast_field(raw_values[field.name], field.dataType)
                for field in feed.schema
            }
        )
        .withColumn("reason", reason)
        .drop("_fields")
    )


def validate_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse and validate every line of the feed's files, excluding valid headers.

    ``reason`` is null for valid records. If a file lacks the expected header, all of its lines
    are rejected because their fields cannot be mapped to columns.
    """
    accepted_files = lines.filter(is_header(feed)).select(
        "file_name", F.lit(True).alias("_accepted")
    )
    records = lines.filter(belongs_to_feed(feed) & ~is_header(feed))
    flagged = lookup_join(records, checkpoint(accepted_files.distinct()), ["file_name"])
    reason = F.when(F.col("_accepted"), F.col("reason")).otherwise(REFUSED_FILE)
    return parse_records(flagged, feed).withColumn("reason", reason).drop("_accepted")


def audit_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its status: ``refused``, ``empty``, ``damaged`` or ``clean``."""
    channel = F.coalesce(
        *(F.when(belongs_to_feed(feed), feed.channel) for feed in FEEDS)
    )
    flagged = lines.filter(channel.isNull()).select(
        "file_name", "line_no", F.lit(False).alias("header"), F.lit(False).alias("good")
    )
    for feed in FEEDS:
        parsed = parse_records(lines.filter(belongs_to_feed(feed)), feed)
        flagged = flagged.union(
            parsed.select(
                "file_name", "line_no", is_header(feed), F.col("reason").isNull()
            )
        )

    has_header = F.bool_or("header")
    malformed = ~F.col("good") & ~F.col("header")
    status = (
        F.when(~has_header, "refused")
        .when(F.count("*") == 1, "empty")
        .when(F.count_if(malformed) > 0, "damaged")
        .otherwise("clean")
    )
    return flagged.groupBy("file_name").agg(
        channel.alias("feed"),
        status.alias("verdict"),
        F.count("*").alias("line_count"),
        F.when(has_header, F.count_if("good")).alias("good_records"),
        F.when(has_header, F.count_if(malformed)).alias("malformed_records"),
        F.when(has_header, F.min(F.when(malformed, F.col("line_no")))).alias(
            "first_malformed_line"
        ),
    )
