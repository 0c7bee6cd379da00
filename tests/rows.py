"""Helpers for building small logs and feeds. All test users and prompts are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from promptmill.schema import FEED_SCHEMA, LOG_SCHEMA

# 30 minutes before New York's daylight-saving transition from 02:00 to 03:00.
START_TIME = datetime(2024, 3, 10, 1, 30)

DEFAULT_PROMPT = {
    "prompt_id": 1,
    "user_id": "ann",
    "timestamp": START_TIME,
    "prompt_text": "hello there",
    "error_description": None,
    "feedback_rating": 4.0,
    "completion_status": "Success",
    "response_time": 2.0,
    "is_premium_user": False,
    "prompt_version": "v1",
    "sentiment_score": 0.0,
    "user_segment": "Free",
    "prompt_type": "chat",
    "device_type": "web",
    "location": "US",
}
CSV_HEADER = ",".join(DEFAULT_PROMPT)
EXAMPLE_CSV_PATH = Path(__file__).with_name("worked_example.csv")


def at(minutes=0, **more):
    """Return the timestamp at the given offset from ``START_TIME``."""
    return START_TIME + timedelta(minutes=minutes, **more)


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_log_from_rows(spark, rows):
    """Create a log DataFrame of default prompts with per-row overrides and IDs starting at 1."""
    prompts = (
        {**DEFAULT_PROMPT, "prompt_id": n, **row} for n, row in enumerate(rows, 1)
    )
    return spark.createDataFrame(make_arrow_table(prompts, LOG_SCHEMA), LOG_SCHEMA)


def make_log_from_columns(spark, **columns):
    """Create a log DataFrame of default prompts, overriding columns with equal-length lists."""
    values = zip(*columns.values(), strict=True)
    return make_log_from_rows(
        spark, [dict(zip(columns, row, strict=True)) for row in values]
    )


def record(**overrides):
    """Return the default prompt as a CSV line, with overrides written verbatim (no escaping)."""
    return ",".join(
        "" if v is None else str(v) for v in {**DEFAULT_PROMPT, **overrides}.values()
    )


def make_delivery(number, **overrides):
    """Create a delivery of the default prompt, with no arrival delay unless overridden."""
    prompt = {**DEFAULT_PROMPT, "prompt_id": number, **overrides}
    return {
        "delivery_id": number,
        "received_at": prompt["timestamp"] or START_TIME,
        **prompt,
    }


def make_feed(spark, deliveries):
    return spark.createDataFrame(make_arrow_table(deliveries, FEED_SCHEMA), FEED_SCHEMA)


def column(df, name, order_by="prompt_id"):
    """Collect the values of column ``name``, sorted by ``order_by``."""
    return [row[name] for row in df.orderBy(order_by).collect()]
