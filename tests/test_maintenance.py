"""Tests for account erasure and migration of the elements column in an existing warehouse."""

import ast
import json
from datetime import date

import pytest

from footfall.actions import local_frame
from footfall.plans.daily import raw_to_metrics
from footfall.plans.erasure import erase_accounts
from footfall.plans.migration import (
    UNREADABLE_ELEMENTS,
    migrate_elements,
    run_elements_migration,
)
from footfall.plans.user_days import build_user_days
from footfall.sources.warehouse import SENTINEL_ROW
from tests.builders import (
    to_datetime,
    list_data_files,
    event,
    make_events_df,
    record,
    write_extract,
    write_pull,
)
from tests.support import assert_rows, failing_once, query_extract, collect_sorted_rows


def test_erasure_purges_account_from_table_files_and_resumes_after_failure(
    spark, warehouse, tmp_path
):
    raw = tmp_path / "raw"
    loaded_at = to_datetime("2022-10-05")
    erased_at = to_datetime("2022-10-01")
    visits = [
        ("1", "2022-09-30"),
        ("1", "2022-10-01"),
        ("2", "2022-10-01"),
        ("2", "2022-10-02"),
    ]
    for day in (3, 4):
        write_pull(
            raw,
            f"2022-10-0{day}",
            [
                *(
                    record(user, f"{event_date}T10:00:00Z")
                    for user, event_date in visits
                ),
                record("1", ""),
            ],
        )
        raw_to_metrics(warehouse, str(raw))
    build_user_days(warehouse.user_days, warehouse.events.read())
    unaffected_files = {
        file for file in list_data_files(warehouse.events.path) if "2022-10-02" in file
    }

    accounts = local_frame(spark, [(1,), (1,), (None,), (99,)], "distinct_id bigint")
    with failing_once(warehouse.mau, "replace_partitions"):
        erase_accounts(warehouse, accounts, erased_at)
    assert erase_accounts(warehouse, accounts, erased_at) == [
        "2022-09-30",
        "2022-10-01",
    ]
    for table in (
        warehouse.events,
        warehouse.staging,
        warehouse.rejected_rows,
        warehouse.user_days,
    ):
        assert table.read_folder().filter("distinct_id = 1").isEmpty()
    assert warehouse.events.read().count() == 2 and unaffected_files <= list_data_files(
        warehouse.events.path
    )
    assert_rows(
        warehouse.dau.rows(),
        [
            SENTINEL_ROW,
            (date(2022, 10, 1), 1, erased_at),
            (date(2022, 10, 2), 1, loaded_at),
        ],
    )
    assert_rows(warehouse.mau.rows(), [SENTINEL_ROW, (date(2022, 10, 1), 1, erased_at)])

    before = list_data_files(warehouse.root)
    assert erase_accounts(warehouse, accounts, to_datetime("2022-12-01")) == []
    assert list_data_files(warehouse.root) == before


def reference_migration(text):
    """Return the expected migration status and parsed value of a stored string, using Python's own parsers."""

    def reject_constant(constant):
        raise ValueError(constant)

    if text is None:
        return "missing", None
    try:
        return "json", json.loads(text, parse_constant=reject_constant)
    except ValueError:
        pass
    try:
        value = ast.literal_eval(text)
        is_json_list = (
            isinstance(value, list)
            and json.loads(json.dumps(value, allow_nan=False)) == value
        )
        return ("converted", value) if is_json_list else ("unreadable", None)
    except (ValueError, SyntaxError, TypeError):
        return "unreadable", None


@pytest.fixture
def printed_extract(tmp_path):
    values = [
        [{"text": 'it\'s "None"\n\\ \x07 \U0001f41f', "n": [1e-07, -3, True, None]}],
        [{"text": 5}, "a"],
        ["{}"],
    ]
    # Synthetic malformed and malicious values.
    malformed = [
        "[{'a': 1}",
        "",
        "{'a': 1}",
        "[('a', 1)]",
        "[{1: 'a'}]",
        "['a', true]",
        "['a', 1e999]",
        "[print('a')]",
    ]
    texts = [
        *map(repr, values),
        *map(json.dumps, values),
        repr(["x'" * 200_000]),
        *malformed,
        "['a']['b']",
        "5",
        None,
    ]
    return write_extract(
        tmp_path,
        event_data=[
            event(n, "2022-10-01", elements=text) for n, text in enumerate(texts)
        ],
    )


@pytest.mark.parametrize(
    "extract", ["printed_extract", "sample_extract", "empty_extract"]
)
def test_migrated_elements_match_python_reference(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    source_rows = collect_sorted_rows(
        query_extract(
            data_dir,
            "SELECT distinct_id, event_time, elements, dl_updated_at FROM event_data",
        )
    )
    for source, migrated in zip(
        source_rows,
        collect_sorted_rows(run_elements_migration(spark, data_dir)),
        strict=True,
    ):
        status, value = reference_migration(source[2])
        elements = value if isinstance(value, list) else None
        text = (
            elements[0].get("text")
            if elements and isinstance(elements[0], dict)
            else None
        )
        derived_fields = None if elements is None else len(elements), (
            text if isinstance(text, str) else None
        )
        assert migrated[:3] + migrated[4:] == (
            *source[:2],
            status,
            *derived_fields,
            source[3],
        )
        assert (
            json.loads(migrated[3]) == value
            if status == "converted"
            else migrated[3] == source[2]
        )


def test_migration_rewrites_only_converted_partitions_and_is_idempotent(
    spark, warehouse
):
    rows = [
        event(1, "2022-10-01", elements="['a']"),
        event(1, "2022-10-02", elements="['cut"),
    ]
    warehouse.events.append(make_events_df(spark, rows))
    unconverted_files = warehouse.events.files(["2022-10-02"])
    migrate_elements(warehouse)
    version = warehouse.events.version()
    assert_rows(migrate_elements(warehouse).select("status"), [("unreadable",)])
    assert (warehouse.events.version(), warehouse.events.files(["2022-10-02"])) == (
        version,
        unconverted_files,
    )
    assert_rows(
        warehouse.table(UNREADABLE_ELEMENTS).rows(),
        [(1, to_datetime("2022-10-02"), "['cut")],
    )
