"""Tests for reading and writing staged CSV batches. All contents are synthetic, and some are deliberately malformed."""

import csv
import random
from datetime import date

import pytest

from footfall import schemas
from footfall.schemas import RECORD_COLUMNS
from footfall.sources.feeds import CsvFeed
from footfall.sources.staged_csv import (
    read_staged_files,
    parse_well_formed_rows,
    write_batch,
)
from tests.builders import to_datetime, to_csv_text, make_df
from tests.support import assert_rows, collect_sorted_rows

BATCH_NAME = "output_20221124000000_20221124010000.csv"


def generate_edge_case_texts(count):
    rng = random.Random(3)
    return [
        "".join(rng.choices('a,"\\\r\n #\t\x00é\U0001f41f', k=rng.randint(1, 6)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "dialect", [{}, {"quoting": csv.QUOTE_MINIMAL}, {"lineterminator": "\n"}]
)
def test_parses_fields_written_by_python_csv_module(spark, tmp_path, dialect):
    texts = generate_edge_case_texts(600)
    rows = list(zip(texts[::2], texts[1::2], strict=True))
    (tmp_path / BATCH_NAME).write_bytes(
        to_csv_text([("uuid", "event"), *rows], **dialect).encode()
    )
    assert_rows(
        parse_well_formed_rows(read_staged_files(spark, str(tmp_path))).select(
            "uuid", "event"
        ),
        rows,
    )


def test_batch_round_trips_unchanged(spark, tmp_path):
    rows = [
        {
            "distinct_id": user,
            "event": text,
            "event_time": to_datetime("2022-03-13 02:30:00.000001"),
            "geoip_latitude": 1e-5,
        }
        for user, text in enumerate(generate_edge_case_texts(300))
    ]
    records_df = make_df(spark, [*rows, {}], schemas.CLEAN_RECORD)
    write_batch(records_df, str(tmp_path), BATCH_NAME)
    assert_rows(
        parse_well_formed_rows(read_staged_files(spark, str(tmp_path))).select(
            *RECORD_COLUMNS
        ),
        collect_sorted_rows(records_df),
    )


def test_write_batch_sorts_header_and_quotes_all_values(spark, tmp_path):
    write_batch(
        make_df(spark, [{"distinct_id": 7}], schemas.CLEAN_RECORD).coalesce(1),
        str(tmp_path),
        BATCH_NAME,
    )
    (part_file,) = (tmp_path / BATCH_NAME).glob("*.csv")
    assert part_file.read_text() == to_csv_text(
        [sorted(RECORD_COLUMNS), [7, *[""] * 15]], lineterminator="\n"
    )


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path):
    files = {
        "output_20221124000000_a.csv": to_csv_text(
            [("distinct_id", "event"), ("007", "NA"), ("1", "a", "b"), ("2",)]
        ),
        "output_20221124010000_b.csv": "\ufeff"
        + to_csv_text([("event", "Event", "distinct_id"), ("x", "y", "-1")]),
        "output_20221124_manual.csv": "distinct_id\n\n9223372036854775807\n9223372036854775808",
        "output_20221125000000_c.csv": to_csv_text([("distinct_id",), ("5",)]),
        "output_20221124000000_a.csv.tmp": to_csv_text([("distinct_id",), ("6",)]),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    staged_df = CsvFeed(spark, str(tmp_path)).rows([date(2022, 11, 24)])
    assert_rows(
        staged_df.select("distinct_id", "event", "reason"),
        [
            (7, "NA", None),
            (None, None, "field_count"),
            (None, None, "field_count"),
            (None, "x", None),
            (2**63 - 1, None, None),
            (None, None, None),
        ],
    )
