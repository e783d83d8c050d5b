"""Input tables stored as Parquet, one folder holding one file per table.

Files and topics arrive as tables with one row per text line or message:

- ``sale_text`` and ``incident_csv``: ``line_id, file_name, line_no, value``.
- ``weather_msgs``: ``record_id, kpart, msg_offset, msg_key, msg_value``.
- ``weather_json``: ``record_id, msg_key, msg_value``.
- ``click_msgs``: ``record_id, kpart, msg_offset, user_key, msg_value``.
- ``click_count_log``: ``record_id, kpart, msg_offset, user_key, count_value``.
- ``lookup_requests``: ``request_id, user_key, requested_at``.

Readers select only the columns a job needs, so Parquet scans prune the
rest; filters written after them are pushed into the scan by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALE_LINES = "sale_text"
INCIDENT_LINES = "incident_csv"
WEATHER_MESSAGES = "weather_msgs"
WEATHER_JSON = "weather_json"
CLICK_MESSAGES = "click_msgs"
CLICK_COUNT_LOG = "click_count_log"
LOOKUP_REQUESTS = "lookup_requests"

LINE_COLUMNS = ("line_id", "file_name", "line_no", "value")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read one table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new table and read it back; an empty table keeps its columns."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sales text lines: ``line_id, file_name, line_no, value``."""
    return read_table(spark, folder, SALE_LINES, *LINE_COLUMNS)


def incident_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Incident CSV lines: ``line_id, file_name, line_no, value``."""
    return read_table(spark, folder, INCIDENT_LINES, *LINE_COLUMNS)


def weather_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw weather topic messages."""
    return read_table(
        spark, folder, WEATHER_MESSAGES, "record_id", "kpart", "msg_offset", "msg_key", "msg_value"
    )


def weather_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """JSON weather records keyed by station."""
    return read_table(spark, folder, WEATHER_JSON, "record_id", "msg_key", "msg_value")


def click_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw click topic messages."""
    return read_table(
        spark, folder, CLICK_MESSAGES, "record_id", "kpart", "msg_offset", "user_key", "msg_value"
    )


def click_count_log(spark: SparkSession, folder: str) -> DataFrame:
    """The published click-count changelog."""
    return read_table(
        spark, folder, CLICK_COUNT_LOG, "record_id", "kpart", "msg_offset", "user_key", "count_value"
    )


def lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests for one user's current click count."""
    return read_table(spark, folder, LOOKUP_REQUESTS, "request_id", "user_key")
