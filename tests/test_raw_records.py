"""Tests for reading raw pull files. All file contents are synthetic, and many are deliberately malformed."""

import json
import random

from pyspark.sql import functions as F

from footfall import schemas
from footfall.audits.raw_files import schema_drift
from footfall.functions import json_text
from footfall.sources.pull_files import read_pull_files, write_pull_files
from footfall.sources.raw_records import classify_files, parse_records
from tests.builders import to_datetime, make_df, pull_path, record, write_pull
from tests.support import assert_rows

PULL_FILE_PATH = "2022-10-01/20221001-150000.json"


def make_pull_files_df(spark, *contents):
    """Build a DataFrame with one pull file per content string, with pull times one second apart."""
    paths = [
        f"2022-10-01/20221001-15{index // 60:02}{index % 60:02}.json"
        for index in range(len(contents))
    ]
    return make_df(
        spark,
        [{"path": p, "content": c} for p, c in zip(paths, contents, strict=True)],
        schemas.PULL_FILE,
    )


def parse_content(spark, content, *columns):
    """Parse one file's content and return the given columns as tuples, ordered by record position."""
    text = content if isinstance(content, str) else json.dumps(content)
    return [
        tuple(row)
        for row in parse_records(make_pull_files_df(spark, text))
        .orderBy("position")
        .select(*columns)
        .collect()
    ]


def test_record_is_cleaned_cast_and_tagged_with_source_file(spark):
    extra_fields = {
        "event": "$identify",
        "elements": [{"$a": 1}],
        "$geoip_latitude": -2.5,
        "file": "x",
        "uuid": "",
    }
    columns = (
        "path",
        "file",
        "distinct_id",
        "event_time",
        "event",
        "elements",
        "geoip_latitude",
        "uuid",
        "previous_id",
    )
    assert parse_content(
        spark, [record("73519", "2022-10-01T14:44:35.546Z", **extra_fields)], *columns
    ) == [
        (
            PULL_FILE_PATH,
            PULL_FILE_PATH[11:],
            7351,
            to_datetime("2022-10-01 14:44:35.546"),
            "$identify",
            '[{"$a":1}]',
            -2.5,
            "",
            None,
        )
    ]


def test_distinct_id_is_parsed_from_first_four_ascii_digits(spark):
    expected_ids = {
        "user-007351": 73,
        "0-1-8-3-9": 183,
        "7": 7,
        123: 123,
        " 12 ": 12,
        "٤٢7": 7,
    }
    expected_ids |= dict.fromkeys(["abc", "", None])
    assert parse_content(
        spark, [record(raw_id, None) for raw_id in expected_ids], "distinct_id"
    ) == [(user,) for user in expected_ids.values()]


def test_numeric_literals_are_preserved_in_all_fields_regardless_of_other_content(
    spark,
):
    cases = {
        '"event":1.50': ("event", "1.50"),
        '"uuid" : 1e3': ("uuid", "1e3"),
        '"distinct_id$":1e3': ("distinct_id", 13),
        '"$geoip_city_name":-0': ("geoip_city_name", "-0"),
        '"elements$":"[]"': ("elements", '"[]"'),
        '"elements":[1e400]': ("elements", "[1e400]"),
        '"elements":{"geoip_latitude":0.1234567890123456789}': (
            "elements",
            '{"geoip_latitude":0.1234567890123456789}',
        ),
        '"elements":["2.50", " \\u0022 b", 2.50]': (
            "elements",
            '["2.50"," \\" b",2.50]',
        ),
    }
    records = (
        parse_records(make_pull_files_df(spark, *(f"{{{member}}}" for member in cases)))
        .orderBy("path")
        .collect()
    )
    assert [
        (column, row[column])
        for row, (column, _) in zip(records, cases.values(), strict=True)
    ] == [*cases.values()]


def test_reads_valid_files_exceeding_default_parser_limits(spark):
    values = ['"' + "x" * 21_000_000 + '"', "7" * 5000, "[" * 900 + "]" * 900]
    files_df = make_pull_files_df(
        spark, *(f'[{{"flags": {value}}}, {{"distinct_id": "1"}}]' for value in values)
    )
    assert_rows(
        classify_files(files_df).select("status", F.size("objects")),
        [("ok", 2)] * len(values),
    )


def test_numeric_literals_are_preserved_in_raw_id(spark):
    numbers = [
        "1.50",
        "1e3",
        "-0",
        "12E+2",
        "123456789012345678901234567890",
        "0.000000001",
    ]
    for separator in (":", " : ", ":\n"):
        content = (
            "["
            + ",".join(f'{{"distinct_id"{separator}{number}}}' for number in numbers)
            + "]"
        )
        assert parse_content(spark, content, "raw_id") == [
            (number,) for number in numbers
        ]


def test_timestamp_requires_timezone_and_valid_date(spark):
    expected_times = {
        "2022-10-01T00:30:00+05:45": to_datetime("2022-09-30 18:45"),
        "2022-10-31T23:59:59.9999999-00:30": to_datetime("2022-11-01 00:29:59.999999"),
        "2022-03-13T02:30:00Z": to_datetime("2022-03-13 02:30"),
        "1969-12-31T23:59:59.5Z": to_datetime("1969-12-31 23:59:59.5"),
        "0001-01-01T00:00:00Z": to_datetime("0001-01-01"),
    }
    invalid_times = [
        "2022-10-01T00:30:00",
        "2022-10-01 00:30:00Z",
        "2022-02-29T00:00:00Z",
        "2022-10-01T24:00:00Z",
        "now",
    ]
    invalid_times += [
        "2022-10-01T00:30:00Z\n",
        "2022-10-01T00:30:00+0700",
        "2022-10-01T00:30:00+07:60",
        "",
        1664584200,
    ]
    expected_times |= dict.fromkeys(invalid_times)
    assert parse_content(
        spark, [record(1, text) for text in expected_times], "event_time"
    ) == [(time,) for time in expected_times.values()]


def test_colliding_keys_resolve_to_last_value_even_if_null(spark):
    content = '[{"$event": "a", "event": "b"}, {"event": "a", "ev$ent": null},'
    content += '{"event": "a", "event": "c"}, {"Event": "d"}]'
    assert parse_content(spark, content, "event") == [("b",), (None,), ("c",), (None,)]


def test_schema_drift_counts_duplicate_key_once_per_record(spark):
    drift_df = schema_drift(
        make_pull_files_df(
            spark, '[{"a": 1, "a": "x", "$a": null, "": [1]}]', '{"a": true}'
        )
    )
    assert_rows(
        drift_df.select("raw_key", "records", "files", "json_types"),
        [("a", 2, 2, "boolean,string"), ("$a", 1, 1, "null"), ("", 1, 1, "array")],
    )


def reference_status(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return "invalid_json"
    elements = value if isinstance(value, list) else [value]
    return (
        "ok"
        if all(isinstance(element, dict) for element in elements)
        else "wrong_shape"
    )


def test_classify_files_accepts_only_strict_json_with_expected_shape(spark):
    texts = [
        "",
        " ",
        "[]",
        "{}",
        " [{}]\n",
        "null",
        "3",
        '"x"',
        "[[]]",
        "[null]",
        "[{},1]",
        '[{},""]',
        '""',
    ]
    texts += [
        "[{}],",
        "[{},]",
        '{"a":NaN}',
        '{"a":01}',
        "{a:1}",
        '{"a":"\t"}',
        '{"a":"\\q"}',
        "[{}]//",
        "\ufeff[]",
    ]
    texts += [
        "[{}][{}]",
        '[{}],"value":[{}]',
        "[{}]}",
        '1,"x":2',
        "[{}]\x00",
        "[{}]\x0c",
        '{"a":+1}',
        '{"a":1.}',
    ]
    rng = random.Random(5)
    valid_json = '[{"a": [1, -2.5e3, {"b": null}], "c": "x\\"y\\\\"}, {"d": true}]'
    for _ in range(400):
        offset = rng.randrange(len(valid_json))
        texts.append(
            valid_json[:offset]
            + rng.choice(["", *'{}[]",:\\ 0e-'])
            + valid_json[offset + rng.randrange(3) :]
        )
    files_df = make_pull_files_df(spark, *texts)
    assert_rows(
        classify_files(files_df).select("content", "status"),
        [(text, reference_status(text)) for text in texts],
    )
    is_valid_after_marking = json_text.is_strict_json(
        json_text.mark_strings(F.col("content"))
    )
    assert_rows(
        files_df.select("content", is_valid_after_marking),
        [(t, reference_status(t) != "invalid_json") for t in texts],
    )


def test_classify_files_ignores_invalid_pull_paths(spark):
    paths = [
        PULL_FILE_PATH,
        f"{PULL_FILE_PATH}.tmp",
        f"raw/{PULL_FILE_PATH}",
        PULL_FILE_PATH[11:],
        f"{PULL_FILE_PATH}\n",
        "2022-10-01/20221001-250000.json",
    ]
    files_df = make_df(
        spark, [{"path": path, "content": "[]"} for path in paths], schemas.PULL_FILE
    )
    assert_rows(
        classify_files(files_df).select("path", "status"),
        [(p, "ok" if p == PULL_FILE_PATH else "ignored") for p in paths],
    )


def test_pull_files_round_trip_between_directory_and_archive(spark, tmp_path):
    contents = {
        "2022-10-01 00:00": "[]",
        "2022-10-01 00:01": "",
        "2022-10-02 00:00": '[\r\n{"é": "\U0001f41f"}]',
    }
    for pull_time, content in contents.items():
        write_pull(tmp_path / "raw", pull_time, content)
    archive_path = str(tmp_path / "raw.parquet")
    unpacked_dir = tmp_path / "unpacked"
    unpacked_dir.mkdir()
    write_pull_files(read_pull_files(spark, str(tmp_path / "raw")), archive_path)
    write_pull_files(read_pull_files(spark, archive_path), str(unpacked_dir))

    expected = [
        (pull_path(pull_time), content) for pull_time, content in contents.items()
    ]
    for location in (archive_path, str(unpacked_dir)):
        assert_rows(read_pull_files(spark, location).drop("version"), expected)
        assert_rows(
            read_pull_files(spark, location, ["2022-10-02", "2022-10-03"]).drop(
                "version"
            ),
            expected[2:],
        )
        assert_rows(read_pull_files(spark, location, []), [])
