"""Tests for CSV ingestion and export. All files are synthetic, and many are deliberately malformed."""

import csv
import gzip
import io
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, TimestampNTZType

from promptmill import build_dashboard, export_dashboard
from promptmill.plans.export import export_tidy_log, publish_dashboard
from promptmill.plans.queries import bi_publish_in_place
from promptmill.schema import LOG_COLUMNS
from promptmill.sources.csv_export import CsvExport
from promptmill.sources.csv_logs import audit_files, parse_documents
from promptmill.sources.csv_syntax import split_fields, split_records, unquote
from promptmill.sources.csv_text import (
    WHOLE_FILE_SETTING,
    read_documents,
    split_large_texts,
)
from promptmill.sources.fields import NULL_VALUE_TOKENS, LogFormat, parse_field
from promptmill.sources.folder import LISTING_TASKS_SETTING, Folder
from promptmill.sources.loading import (
    LoadedLog,
    RejectedInputError,
    load_csv_logs,
    load_text_records,
)
from promptmill.sources.queries import csv_log_load
from promptmill.sources.replay import unpack_files, with_file_ids
from promptmill.sources.tables import read_feed, read_log, read_table
from tests.comparing import assert_same_rows
from tests.rows import (
    CSV_HEADER,
    DEFAULT_PROMPT,
    at,
    column,
    make_log_from_rows,
    make_log_from_columns,
    record,
)
from tests.stops import stopped_before_commit
from tests.tasks import measure_max_stage_tasks


@pytest.fixture
def landing(tmp_path):
    """Return a function that writes a file to the landing directory and returns the directory path.

    The directory name deliberately contains a space and glob characters.
    """
    landing_dir = tmp_path / "in [1]"

    def write_file(name, *lines, end="\n"):
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(end.join(lines).encode())
        return str(landing_dir)

    return write_file


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            LongType(),
            {" +007 ": 7, "-9223372036854775808": -(2**63)},
            ["9223372036854775808", "1.0", "1e3", "\t1", "1\n", "٣", " "],
        ),
        (
            DoubleType(),
            {".75": 0.75, "5.": 5.0, "-1E-2": -0.01, " 4 ": 4.0},
            ["4/5", "3,5", "1d", "1f", "Infinity", "0x10", ".", "1e", " NaN"],
        ),
        (
            BooleanType(),
            {"tRUE": True, " 0": False, "1": True},
            ["yes", "t", "2", "1.0"],
        ),
        (
            TimestampNTZType(),
            {
                "2024-02-29": datetime(2024, 2, 29),
                "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
                " 2024-01-01 23:59:59.999999999-05:00": datetime(
                    2024, 1, 1, 23, 59, 59, 999_999
                ),
            },
            [
                "2023-02-29",
                "2024-1-1",
                "2024-01-01 24:00:00",
                "2024-01-01 10:00:60",
                "2024-01-01Z",
            ],
        ),
    ],
)
def test_parse_field_parses_valid_values_and_nulls_invalid_ones(spark, kind, good, bad):
    raw_df = spark.createDataFrame([(text,) for text in [*good, *bad]], "text string")
    parsed = dict(raw_df.select("text", parse_field("text", kind)).collect())
    assert parsed == good | dict.fromkeys(bad)


def test_null_value_tokens_are_parsed_as_null(spark, landing, tmp_path):
    tokens = [*NULL_VALUE_TOKENS, '"NA"', " NA", "none"]
    records = [record(prompt_id=n, location=text) for n, text in enumerate(tokens)]
    log = load_csv_logs(
        spark, landing("a.csv", CSV_HEADER, *records), tmp_path / "log"
    ).accepted()
    assert column(log, "location") == [None] * 20 + [" NA", "none"]


@pytest.mark.parametrize(
    "whole_file_bytes", [10**7, 800], ids=["whole", "line by line"]
)
def test_record_splitting_matches_csv_module(
    spark, landing, setting, either_way, whole_file_bytes
):
    setting(WHOLE_FILE_SETTING, whole_file_bytes)
    setting("spark.sql.files.maxPartitionBytes", 3000)
    rng = random.Random(0)

    def make_random_field():
        quoted = "".join(
            rng.choices(["a", ",", '""', "\n", "\r\n", "\\", "é"], k=rng.randrange(7))
        )
        return rng.choice(
            [f'"{quoted}"', f'"{quoted}"', "", " x ", '5" disk', "back\\"]
        )

    lines = [
        ",".join(make_random_field() for _ in range(rng.randrange(4)))
        for _ in range(1500)
    ]
    body = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
    documents = read_documents(spark, landing("a.csv", "\ufeff", "\r", "head,er", body))
    parsed = documents.select(
        F.transform(
            split_records(F.col("csv_text")),
            lambda text: F.transform(split_fields(text), unquote),
        )
    ).collect()
    expected = [
        fields for fields in csv.reader(io.StringIO(body, newline="")) if fields
    ]
    assert (len(parsed) > 100) == (whole_file_bytes == 800)
    assert all(records[0] == ["head", "er"] for (records,) in parsed)
    assert sorted(fields for (records,) in parsed for fields in records[1:]) == sorted(
        expected
    )


@pytest.mark.parametrize("whole_file_bytes", [10**7, 640], ids=["whole", "in chunks"])
def test_multiline_header_does_not_drop_records(
    spark, landing, tmp_path, setting, whole_file_bytes
):
    setting(WHOLE_FILE_SETTING, whole_file_bytes)
    setting("spark.sql.files.maxPartitionBytes", 5000)
    header = f'\ufeff"a rather long name\nof three\r\nlines",{CSV_HEADER}'
    records = [
        f'"a\n""b""",{record(prompt_id=n if n % 10 else "bad")}' for n in range(200)
    ]
    loaded = load_csv_logs(spark, landing("a.csv", header, *records), tmp_path / "log")
    text = "\n".join([header, *records])
    assert len(list(csv.reader(io.StringIO(text[1:], newline="")))) == 1 + 200
    assert column(loaded.accepted(), "prompt_id") == [n for n in range(200) if n % 10]
    assert column(loaded.quarantined(), "original") == [records[0]] * 20

    files_df = spark.createDataFrame(
        [(1, text), (2, "\n" * 700)], "file_id long, csv_text string"
    )
    audit = audit_files(split_large_texts(files_df)).drop(
        "missing_columns", "unknown_columns"
    )
    assert_same_rows(
        audit.collect(), [(1, "loaded", 200, 180, 20), (2, "empty", 0, 0, 0)]
    )


def test_published_path_exposes_only_latest_committed_export(spark, tmp_path):
    def read_published_ids():
        files = sorted((tmp_path / "current").glob("*.csv"))
        return [
            row["id"]
            for f in files
            for row in csv.DictReader(f.read_text().splitlines())
        ]

    export = CsvExport(spark, tmp_path)
    export.publish(spark.range(3))
    with pytest.raises(ValueError, match="user_id"):
        publish_dashboard(make_log_from_rows(spark, [{}]).drop("user_id"), tmp_path)
    with stopped_before_commit(Folder(spark, tmp_path)):
        export.publish(spark.range(7, 9))
    assert read_published_ids() == ["0", "1", "2"]
    export.publish(spark.range(7, 9))
    assert read_published_ids() == ["7", "8"]
    assert (
        spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True).count()
        == 2
    )
    export.publish(spark.range(0))
    assert read_published_ids() == []
    assert len(list(tmp_path.glob("_replaced-*"))) == 2


def test_publish_refuses_to_overwrite_non_export_directory(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError):
        CsvExport(spark, tmp_path).publish(spark.range(1))


def test_published_output_matches_dashboard_after_each_run(spark, odd):
    logs = enumerate([read_log(spark, odd), read_feed(spark, odd)], 1)
    expected = [
        (run, *row) for run, log in logs for row in build_dashboard(log).collect()
    ]
    assert_same_rows(bi_publish_in_place(spark, odd).collect(), expected)


def test_rejected_input_is_quarantined_with_reason(spark, landing, tmp_path):
    bad_records = {
        record(
            feedback_rating="4/5", timestamp="soon"
        ): "bad_values: feedback_rating,timestamp",
        record() + ",": "surplus_fields",
        " ": "bad_values: is_premium_user,prompt_id",
        record(prompt_text='"never closed'): "unclosed_quote",
    }
    landing("mixed 100%+.csv", CSV_HEADER, record(), "", *bad_records, end="\r\n")
    landing("empty.csv")
    landing("blank.csv", "", "")
    landing("header.csv", CSV_HEADER)
    landing("_hidden.csv")
    input_dir = landing(
        "misspelt.csv", CSV_HEADER.replace("user_id", "User_Id"), record()
    )

    loaded = load_csv_logs(spark, input_dir, tmp_path / "log")
    assert loaded.accepted().collect() == [
        ("mixed 100%+.csv", *DEFAULT_PROMPT.values())
    ]
    assert_same_rows(
        loaded.quarantined().select("source_file", "original", "reason").collect(),
        [
            *(
                ("mixed 100%+.csv", text, reason)
                for text, reason in bad_records.items()
            ),
            ("empty.csv", None, "empty_file"),
            ("blank.csv", None, "empty_file"),
            ("misspelt.csv", record(), "missing_columns: user_id"),
        ],
    )
    assert_same_rows(
        audit_files(read_documents(spark, input_dir)).collect(),
        [
            ("mixed 100%+.csv", "loaded", "", "", 5, 1, 4),
            ("empty.csv", "empty", "", "", 0, 0, 0),
            ("blank.csv", "empty", "", "", 0, 0, 0),
            ("header.csv", "loaded", "", "", 0, 0, 0),
            ("misspelt.csv", "missing_columns", "user_id", "User_Id", 1, 0, 1),
        ],
    )


def test_strict_export_fails_on_bad_records_and_preserves_previous_output(
    spark, landing, tmp_path
):
    input_dir = landing("good.csv", CSV_HEADER, record())
    export_dashboard(spark, input_dir, tmp_path / "out", strict=True)
    landing("bad.csv", CSV_HEADER, record(prompt_id="p-1"))
    with pytest.raises(RejectedInputError, match=r"bad\.csv.*prompt_id"):
        export_dashboard(spark, input_dir, tmp_path / "out", strict=True)
    assert CsvExport(spark, tmp_path / "out" / "dashboard").read().count() == 1


def test_export_overwrites_previous_output(spark, landing, tmp_path):
    export_dashboard(spark, landing("a.csv", CSV_HEADER, record()), tmp_path / "out")
    rerun = export_dashboard(
        spark, landing("a.csv", CSV_HEADER, record(prompt_id=2)), tmp_path / "out"
    )
    assert column(rerun.rows, "prompt_id") == [2]
    assert rerun.kpis.first().total_records == 1


def test_export_preserves_infinite_lift(spark, landing, tmp_path):
    records = [record(completion_status="Error"), record(prompt_version="v2")]
    dashboard_df = export_dashboard(
        spark, landing("a.csv", CSV_HEADER, *records), tmp_path / "out"
    ).rows
    assert column(dashboard_df, "success_improvement_pct") == [float("inf")] * 2


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        export_dashboard(spark, tmp_path / "nowhere", tmp_path / "out")


def test_load_rejects_output_path_inside_input_directory(spark, landing):
    input_dir = landing("a.csv", CSV_HEADER, record())
    with pytest.raises(ValueError, match="must not lie inside"):
        load_csv_logs(spark, input_dir, f"{input_dir}/typed")
    assert load_csv_logs(spark, input_dir, f"{input_dir} typed").accepted().count() == 1


def test_load_supports_other_hadoop_file_systems(spark, odd, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.shared.link./data", tmp_path.as_uri())
    landing_uri, log_uri = (
        f"viewfs://shared/data/{name}" for name in ("landing", "log")
    )
    unpack_files(read_table(spark, odd, "prompt_log_files"), landing_uri)
    loaded = with_file_ids(load_csv_logs(spark, landing_uri, log_uri).accepted())
    assert_same_rows(loaded.collect(), csv_log_load(spark, odd).collect())


def test_load_does_not_launch_one_task_per_subdirectory(spark, landing, tmp_path):
    for i in range(300):
        input_dir = landing(f"{i}/log.csv", CSV_HEADER, record(prompt_id=i))
    log_path = tmp_path / "log"
    assert (
        measure_max_stage_tasks(
            spark, lambda: load_csv_logs(spark, input_dir, log_path)
        )
        < 150
    )
    assert column(LoadedLog(spark, log_path).accepted(), "prompt_id") == list(
        range(300)
    )
    assert spark.conf.get(LISTING_TASKS_SETTING, None) is None


def test_load_supports_gzip_and_custom_timestamp_format(spark, tmp_path):
    lines = [
        CSV_HEADER,
        record(timestamp="10.03.2024 02:30"),
        record(timestamp="31.02.2024 10:00"),
    ]
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    german_format = LogFormat(time_pattern="dd.MM.yyyy HH:mm")
    loaded = load_csv_logs(
        spark, tmp_path / "a.csv.gz", tmp_path / "log", log_format=german_format
    )
    assert loaded.accepted().select("source_file", "timestamp").collect() == [
        ("a.csv.gz", at(60))
    ]
    assert column(loaded.quarantined(), "reason") == ["bad_values: timestamp"]


def test_export_supports_string_prompt_ids(spark, landing, tmp_path):
    input_dir = landing("a.csv", CSV_HEADER, record(prompt_id="P-001"))
    result = export_dashboard(
        spark, input_dir, tmp_path / "out", log_format=LogFormat(text_ids=True)
    )
    assert column(result.rows, "prompt_id") == ["P-001"]


def test_large_files_with_same_basename_are_read_separately(spark, landing, setting):
    setting(WHOLE_FILE_SETTING, 1000)
    landing("day=1/log.csv", CSV_HEADER, *[record()] * 20)
    landing("day=2/log.csv", f"extra,{CSV_HEADER}", *[f"x,{record()}"] * 30)
    landing("day=2/late/log.csv", CSV_HEADER, record())
    audit = audit_files(read_documents(spark, landing("day=3/log.csv")))
    assert dict(audit.select("source_file", "accepted_records").collect()) == {
        "day=1/log.csv": 20,
        "day=2/log.csv": 30,
        "day=2/late/log.csv": 1,
        "day=3/log.csv": 0,
    }


def test_quarantined_text_records_preserve_raw_values(spark, tmp_path):
    records = make_log_from_rows(spark, [{}, {}]).select(
        *(F.col(n).cast("string") for n in LOG_COLUMNS)
    )
    records = records.withColumn(
        "response_time", F.expr("if(prompt_id = '1', '2.4s', '2.4')")
    )
    loaded = load_text_records(records, tmp_path / "log")
    assert column(loaded.accepted(), "response_time") == [2.4]
    assert loaded.quarantined().first().original.response_time == "2.4s"
    with pytest.raises(RejectedInputError, match="response_time"):
        load_text_records(records, tmp_path / "log", strict=True)


def test_export_round_trips_text_and_sorts_files_by_time(
    spark, tmp_path, monkeypatch, either_way
):
    monkeypatch.setattr("promptmill.sources.csv_export._LOG_BYTES_WORTH_A_FILE", 100)
    texts = [
        'a "b", c\r\nd',
        "a\rb",
        "ends in \\",
        '\\"',
        "#x",
        "NA",
        "a  \t b",
        "x" * 125_000,
    ] * 8
    times = [
        None if n % 9 == 0 else at(n * 37 % 20, microseconds=1)
        for n in range(len(texts))
    ]
    log = make_log_from_columns(spark, prompt_text=texts, timestamp=times)

    exported_df = export_tidy_log(log, tmp_path)
    assert (column(exported_df, "prompt_text"), column(exported_df, "timestamp")) == (
        texts,
        times,
    )
    files = sorted(Path(CsvExport(spark, tmp_path).path).glob("*.csv"))
    contents = (io.StringIO(file.read_bytes().decode(), newline="") for file in files)
    written_rows = [row for content in contents for row in csv.DictReader(content)]
    ranks = [int(row["time_rank"]) for row in written_rows]
    assert len(files) > 1
    assert ranks == sorted(ranks)
    assert written_rows[-1]["timestamp"] == ""
    assert sorted(row["prompt_text"] for row in written_rows) == sorted(texts)


@pytest.mark.parametrize("extra_columns", [0, 16, 40])
def test_parsed_text_matches_csv_module_for_any_column_count(spark, extra_columns):
    rng = random.Random(0)
    alphabet = ["a", " ", ",", '"', "\n", "\r\n", "\r", "\\", "#", "\t", "é"] * 9 + [
        "\0",
        "\uffff",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(1, 8))) for _ in range(3000)]
    column_names = sorted(
        [*LOG_COLUMNS, *map(str, range(extra_columns))], key="prompt_text".__ne__
    )
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, column_names)
    writer.writeheader()
    writer.writerows(
        DEFAULT_PROMPT | {"prompt_id": n, "prompt_text": text, "location": text}
        for n, text in enumerate(texts)
    )
    buffer.write(record(prompt_id=-1) + "," * 17 + '"never closed')
    parsed_df = parse_documents(
        spark.createDataFrame([(buffer.getvalue(),)], "csv_text string")
    )
    valid_df = parsed_df.filter("reason IS NULL").select(
        "prompt_id", "prompt_text", "location"
    )
    assert sorted(valid_df.collect()) == [
        (n, text, text) for n, text in enumerate(texts)
    ]
    assert column(parsed_df.filter("reason IS NOT NULL"), "reason") == [
        "unclosed_quote"
    ]
