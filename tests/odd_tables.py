"""Small synthetic input tables covering edge cases found in real data.

The data is skewed: a third of the prompts come from one account, and half of those are duplicates
of one row. Timestamps include ties, nulls, intervals exactly at or just past the session gap, and
values on both sides of a daylight-saving transition and the Unix epoch.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from promptmill.schema import FEED_SCHEMA, LOG_COLUMNS, LOG_SCHEMA, REQUIRED_COLUMNS
from tests.rows import DEFAULT_PROMPT, START_TIME, make_arrow_table

VALUES = {
    "user_id": [
        None,
        "",
        "nan",
        " u1",
        "U1",
        "ü",
        "😀",
        "\uffee",
        *(f"u{n}" for n in range(40)),
    ],
    "prompt_text": [
        None,
        "",
        " \t\u3000",
        "None",
        "How  TO write SQL?",
        "how to\nwrite sql?",
        "claſſic hıstory??",
        'say "hi",\r\nthen\\ stop',
        "ΟΔΟΣ İstanbul\u00a0café\u200b",
        "C++ .* 100% 🙂",
        "word " * 45,
        "one two three",
    ],
    "error_description": [None, None, "", "Timed out", "line one\nline two "],
    "feedback_rating": [
        None,
        None,
        math.nan,
        -1.0,
        0.0,
        1.0,
        2.0,
        2.5,
        3.0,
        4.0,
        4.5,
        5.0,
        10.0,
    ],
    "completion_status": ["Success"] * 5
    + [None, "success", "Success ", "Error", "Timeout"],
    "response_time": [
        None,
        math.nan,
        -1.0,
        -0.0,
        0.0,
        0.375,
        1.25,
        3.0,
        3.125,
        10.0,
        10.5,
        900.0,
    ],
    "is_premium_user": [False, False, True],
    "prompt_version": ["v1", "v1", "v1", "v2", "v2", "v2", "V2", "v1 ", "v3", None],
    "sentiment_score": [None, math.nan, -0.9, -0.1, 0.0, 0.1, 0.1005, 0.75],
    "user_segment": [None, "", "nan", "Free", "Free", "Free", " Free", "Pro", "pro"],
    "prompt_type": [None, "chat", "chat", "code", "Code"],
    "device_type": [None, "web", "web\u00a0", "mobile"],
    "location": [None, "NA", "US", "nan"],
}
BASE_TIMESTAMPS = [START_TIME] * 6 + [
    START_TIME + timedelta(days=n) for n in (-45, -30, -7, 1, 6, 7, 25, 29, 30)
]
BASE_TIMESTAMPS += [datetime(2024, 2, 29, 23), datetime(1969, 12, 31, 23)]
TIME_OFFSETS = [timedelta(minutes=n) for n in (0, 0, 5, 30, 35, 60, 90, 210)]
JITTERS = [timedelta(0)] * 3 + [timedelta(microseconds=1), timedelta(microseconds=-1)]
ARRIVAL_DELAYS = [
    timedelta(minutes=n) for n in (0, 0, 1, 45, 119, 120, 120, 121, -1, 90_000)
]
MALFORMED_VALUES = [
    "4/5",
    "NA",
    " 7 ",
    "1e1",
    "",
    "2024-02-30",
    "2024-01-05T10:00:00.1234567+02:00",
    "TRUE",
]


def write(output_dir, prompts, seed=0):
    """Write all input tables to ``output_dir`` as Parquet, with about ``prompts`` rows in each."""
    rng = random.Random(seed)
    log_rows = _prompts(rng, prompts)
    string_type = pa.string()
    timestamp_type = pa.timestamp("us")
    long_type = pa.int64()
    csv_contents = [
        _generate_csv_content(rng, variant) for variant in range(8 if prompts else 0)
    ]
    keywords = [
        ("code", "C++"),
        ("code", " SQL"),
        ("any", ".*"),
        (None, "word"),
        ("blank", " "),
    ]
    keywords = (
        [*keywords, ("how", "HOW\tTO"), ("Zed", "c++"), ("lost", None)]
        if prompts
        else []
    )
    events = [
        (n, rng.choice([None, 1, 1, 2, 3]), row["timestamp"])
        for n, row in enumerate(log_rows)
    ]
    tables = {
        "prompt_logs": make_arrow_table(log_rows, LOG_SCHEMA),
        "prompt_feed": make_arrow_table(
            _generate_deliveries(rng, prompts), FEED_SCHEMA
        ),
        "prompt_log_raw": _table(
            [
                (n, *_to_corrupted_text_fields(rng, row).values())
                for n, row in enumerate(log_rows)
            ],
            record_id=long_type,
            **dict.fromkeys(LOG_COLUMNS, string_type),
        ),
        "prompt_log_files": _table(
            [
                (n, "export.csv", rng.choice(BASE_TIMESTAMPS), content)
                for n, content in enumerate(csv_contents)
            ],
            file_id=long_type,
            file_name=string_type,
            landed_at=timestamp_type,
            csv_text=string_type,
        ),
        "topic_keywords": _table(keywords, topic=string_type, keyword=string_type),
        "events": _table(
            events, event_id=long_type, user_id=long_type, ts=timestamp_type
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _table(rows, **column_types):
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(column_types))


def _prompts(rng, count):
    rows = []
    for index in range(count):
        row = {
            **DEFAULT_PROMPT,
            **{name: rng.choice(values) for name, values in VALUES.items()},
        }
        row["prompt_id"] = rng.choice([None, *[2**40 + rng.randrange(count)] * 9])
        timestamp = (
            rng.choice(BASE_TIMESTAMPS) + rng.choice(TIME_OFFSETS) + rng.choice(JITTERS)
        )
        row["timestamp"] = rng.choice([None, *[timestamp] * 9])
        if index % 6 == 0:
            row["user_id"] = "relay"
        elif index % 6 == 1:
            timestamp = rng.choice([None, START_TIME, START_TIME])
            row = {**DEFAULT_PROMPT, "user_id": "relay", "timestamp": timestamp}
        rows.append(row)
    return rows


def _generate_deliveries(rng, count):
    delivery_ids = rng.sample(range(count), count)
    for delivery_id, row in zip(delivery_ids, _prompts(rng, count), strict=True):
        sent_at = max(row["timestamp"] or START_TIME, START_TIME - timedelta(days=45))
        yield {
            "delivery_id": delivery_id,
            "received_at": sent_at + rng.choice(ARRIVAL_DELAYS),
            **row,
        }


def _to_corrupted_text_fields(rng, row):
    """Convert the row's values to strings, deliberately corrupting about 3% of them."""
    fields = {
        name: None if row[name] is None else str(row[name]) for name in LOG_COLUMNS
    }
    return {
        name: rng.choice(MALFORMED_VALUES) if rng.random() < 0.03 else fields[name]
        for name in fields
    }


def _generate_csv_content(rng, variant):
    if variant == 0:
        return ""
    header = {
        1: REQUIRED_COLUMNS,
        2: (*LOG_COLUMNS[1:], "Prompt_Id"),
        3: ("session_id", *reversed(LOG_COLUMNS)),
    }.get(variant, LOG_COLUMNS)
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if variant == 4 else csv.QUOTE_MINIMAL
    writer = csv.writer(
        buffer, lineterminator="\r\n" if variant % 2 else "\n", quoting=quoting
    )
    writer.writerow(header)
    for row in _prompts(rng, {6: 0, 7: 200}.get(variant, 40)):
        fields = [*map(_to_corrupted_text_fields(rng, row).get, header)]
        writer.writerow(rng.choice([*[fields] * 12, [], fields[:-2], [*fields, ""]]))
    return "\ufeff" * (variant == 5) + buffer.getvalue()
