"""Generate a small extract of edge cases. All data is synthetic, and much of it is deliberately malformed.

Timestamps cluster around midnights, month ends, DST transitions and the boundaries that the jobs check.
The data is skewed: one user has a third of the rows. Some stored events have load timestamps from
future runs, and the daily table's latest load timestamp causes the first pending run to be rejected.
"""

import json
import random
from datetime import date, datetime, timedelta

from footfall.functions.times import DAY, HOUR, midnight
from footfall.schemas import RECORD_COLUMNS
from tests.builders import to_datetime, to_csv_text, pull_path

MICROSECOND = timedelta(microseconds=1)
HALF_HOUR = timedelta(minutes=30)

USERS = [7] * 10 + [0, -3, 2**63 - 1, *range(100, 117)]
ANCHOR_TIMES = [
    *[
        "1969-12-31 23:00",
        "2022-01-01",
        "2022-03-13 02:00",
        "2022-09-30 23:00",
        "2022-10-31 22:30",
    ],
    *[
        "2022-11-06 01:00",
        "2022-11-23 23:30",
        "2022-11-25",
        "2022-11-27 23:45",
        "2031-03-05 06:00",
    ],
    *[f"2022-10-{day:02} 12:00" for day in (3, 4, 5, 10, 11, 17, 24)],
]
EVENT_GAPS = [
    MICROSECOND,
    timedelta(seconds=1.5),
    timedelta(minutes=5),
    HALF_HOUR - MICROSECOND,
    HALF_HOUR,
    HALF_HOUR + MICROSECOND,
    HOUR,
]
EVENT_NAMES = [
    *["listing_view", "cart_add", "checkout_start", "order_placed"] * 4,
    *[
        None,
        None,
        "",
        " ",
        "Cart_add",
        "cart_add ",
        "$tap",
        'say "hi",\r\nback\\',
        "café",
        "café",
    ],
    *["ｓhare", "\U0001f41f", "NA", "null"],
]
ELEMENTS = [
    *[
        None,
        "[]",
        "[]",
        "",
        "{}",
        '{"tag_name": "a"}',
        "[{'tag_name': 'a'}]",
        '[{"tag_name": "a"',
    ],
    '[{"text": "x"}] []',
    '[{"tag_name": "a", "text": "S\\u00e4ve"}, {"tag_name": "a", "text": "Säve"}, {"tag_name": "div"}]',
    ' [1, {"tag_name": "b", "text": null}, "{\\"tag_name\\": \\"quoted\\"}", null, [{"tag_name": "nested"}], {}] ',
]
GEO_COLUMNS = [name for name in RECORD_COLUMNS if name.startswith("geoip_")]
GEO_LOCATIONS = [
    (None,) * 10,
    ("Port", "NA", "North", "XA", "Xland", -0.1, 179.9, "01", "One", "America/Denver"),
    ("Port", "NA", "North", "XA", "Xland", -0.2, 179.6, None, None, "Asia/Kathmandu"),
    ("", "NA", "North", "xa", "xland", 90.0, -180.0, "01", "One", "Australia/Adelaide"),
    ("Hill", "OR", "Other", "", "", 0.0, 0.0, "01", "", "asia/bangkok"),
    (None, "OR", "Other", "XB", "Yland", float("nan"), 10.0, "02", "Two", "+07:00"),
    ("Şal", None, None, None, "Yland", 0.0, -179.9, "02", "Two", "Europe/Vienna "),
    ("Far", "OR", "Other", "XB", None, 999.0, 999.0, "02", "Two", "UTC"),
]
RAW_IDS = [
    *[
        "4817",
        "4817",
        4817,
        "48170",
        "user-007351",
        "0073",
        " 73 ",
        "dev-a",
        "DEV-A",
        "dev-b",
        5,
        -12,
        "9999999",
    ],
    *["", None, "٤٢", "\U0001f41f1", "ｓ1"],
]
INVALID_TIMESTAMPS = [
    "",
    None,
    "soon",
    "2022-02-30T00:00:00Z",
    "2022-10-01T10:00:00",
    "2022-10-01 10:00:00Z",
    1664618400,
]
MALFORMED_FILES = [
    "",
    " \n",
    "<html>",
    "null",
    "[1,2]",
    '[{"a":1},"end"]',
    "[{}, null]",
    "[{'a': 1}]",
    "[]",
    "{}",
    '"[]"',
]


def _generate_sessions(rng: random.Random, min_rows: int) -> list[dict]:
    """Generate event rows in per-user sequences, with gaps on both sides of the session timeout."""
    rows = []
    while len(rows) < min_rows:
        user_id = rng.choice(USERS)
        event_time = to_datetime(rng.choice(ANCHOR_TIMES))
        location = rng.choice(GEO_LOCATIONS)
        for _ in range(rng.randint(1, 12)):
            location = rng.choice([location, location, rng.choice(GEO_LOCATIONS)])
            pulled_at = event_time + rng.choice(
                [-HOUR, timedelta(), timedelta(seconds=1), HOUR, DAY, 7 * DAY]
            )
            row = {
                "distinct_id": user_id,
                "event_time": event_time,
                "event": rng.choice(EVENT_NAMES),
            }
            row["elements"] = rng.choice(ELEMENTS)
            row["file"] = rng.choice(
                [
                    None,
                    "cache.db",
                    "20221301-000000.json",
                    *[pull_path(pulled_at)[11:]] * 7,
                ]
            )
            row["uuid"] = rng.choice(
                [None, "", "U-1", *[f"u-{rng.randrange(min_rows)}"] * 7]
            )
            rows.append(row | dict(zip(GEO_COLUMNS, location, strict=True)))
            event_time += rng.choice([*EVENT_GAPS, *EVENT_GAPS, DAY - HOUR, DAY])
    return rows


def _generate_events(rng: random.Random) -> list[dict]:
    edge_load_times = [
        "2022-10-14 12:00",
        "2022-11-24",
        "2022-11-24 06:30",
        "2022-11-25 09:00",
        "2022-11-27",
        "2022-12-01",
    ]
    events_by_key = {}
    for row in _generate_sessions(rng, 1500):
        default_load_time = (
            midnight(row["event_time"].date()) + rng.choice([1, 1, 1, 2, 9]) * DAY
        )
        load_time = (
            to_datetime(rng.choice(edge_load_times))
            if rng.random() < 0.03
            else default_load_time
        )
        events_by_key[row["distinct_id"], row["event_time"]] = row | {
            "dl_updated_at": load_time
        }
    return list(events_by_key.values())


def _generate_staged_rows(rng: random.Random, events: list[dict]) -> list[dict]:
    rows = []
    for row in _generate_sessions(rng, 400):
        existing_row = rng.choice(events + rows)
        if rng.random() < 0.2:
            row |= {
                name: existing_row[name]
                for name in rng.choice([RECORD_COLUMNS, ("distinct_id", "event_time")])
            }
        row |= {
            name: None for name in ("distinct_id", "event_time") if rng.random() < 0.05
        }
        row["batch_start"] = datetime(
            2022, 11, rng.choice([23, 24, 25, 26, 28, 30]), rng.choice([0, 1, 23])
        )
        rows += [row] * rng.choice([1, 1, 2])
    return [*rows, {"batch_start": datetime(2022, 12, 2, 5)}]


def _generate_staged_files(rng: random.Random, staged_rows: list[dict]) -> list[dict]:
    files = []
    for shard in range(24):
        batch_start = datetime(2022, 11, rng.choice([24, 24, 25]), rng.choice([0, 23]))
        header = sorted(
            {
                *rng.sample(RECORD_COLUMNS, 15),
                *rng.sample(["app_version", "Event", "uuid"], 1),
            }
        )
        csv_rows = [header]
        for row in rng.sample(staged_rows, rng.randrange(12)):
            event_time = row.get("event_time")
            fields = row | {
                "event_time": event_time
                and rng.choice(
                    [f"{event_time.isoformat()}Z"] * 7 + INVALID_TIMESTAMPS[2:5]
                )
            }
            fields["distinct_id"] = rng.choice(
                [row.get("distinct_id")] * 9 + ["0007", "٧", " 7", "9" * 20]
            )
            fields["geoip_latitude"] = rng.choice([1.5, "n/a", "", "-2e1"])
            csv_rows.append(
                [*map(fields.get, header), "surplus"][
                    : len(header) + rng.choice([0] * 12 + [-1, 1])
                ]
            )
        name = f"output_{batch_start:%Y%m%d%H%M%S}_{batch_start + HOUR:%Y%m%d%H%M%S}_{shard}.csv"
        files.append({"file_name": name, "content": to_csv_text(csv_rows)})
    invalid_files = {
        "notes.txt": files[0]["content"],
        "output_20221124000000_20221124010000_empty.csv": "",
    }
    return files + [
        {"file_name": name, "content": content}
        for name, content in invalid_files.items()
    ]


def _generate_raw_record(rng: random.Random, row: dict) -> dict:
    iso_time = row["event_time"].isoformat()
    record = {
        "distinct_id": rng.choice(RAW_IDS),
        "timestamp": rng.choice(
            INVALID_TIMESTAMPS
            + [f"{iso_time}Z", f"{iso_time}Z", f"{iso_time}+05:45", f"{iso_time}-00:30"]
            * 6
        ),
        "event": row["event"],
        "uuid": row["uuid"],
        "elements": rng.choice(
            [
                [],
                [{"$text": 'a "b"', "nth_child": 2}, 5],
                None,
                {"tag_name": "a"},
                "[]",
                "",
            ]
        ),
        **{
            rng.choice(["$", "$", "$", ""]) + name: row[name]
            for name in GEO_COLUMNS
            if name != "geoip_latitude"
        },
        "$geoip_latitude": rng.choice([-2.25, 7, None, "n/a"]),
    }
    extra_fields = [
        (
            "$previous_id",
            rng.choice(["", None, "dev-a", "dev-b", f"dev-{rng.randrange(40)}"]),
        ),
        ("file", "x"),
    ]
    extra_fields += [("geoip_city_name", None), ("$event", "later")]
    extra_fields += [("flags", {"$beta": True}), ("Flags", False), ("flags", 3.5)]
    record |= dict(rng.sample(extra_fields, rng.choice([0, 0, 0, 1])))
    return {key: value for key, value in record.items() if rng.random() > 0.03}


def _generate_pull_files(rng: random.Random) -> list[dict]:
    files = {}
    for start in [
        "2022-09-30 23:58",
        "2022-10-13 03:00",
        "2022-10-31 22:58",
        "2022-10-31 23:55",
        "2022-11-30 23:55",
    ]:
        pulled_at = to_datetime(start)
        for _ in range(16):
            records = [
                _generate_raw_record(rng, row) for row in _generate_sessions(rng, 1)
            ]
            payload = json.dumps(
                records + records[:1],
                indent=rng.choice([None, 1]),
                ensure_ascii=rng.random() < 0.5,
            )
            malformed_payload = rng.choice(
                [
                    *MALFORMED_FILES,
                    payload[:-9],
                    payload + payload,
                    json.dumps(records[0]),
                ]
            )
            files[pull_path(pulled_at)] = (
                malformed_payload if rng.random() < 0.4 else payload
            )
            pulled_at += timedelta(seconds=rng.choice([1, 59, 60, 60, 60, 61]))
    files |= {
        "2022-10-31/20221031-233000.json.tmp": payload,
        "20221031-233000.json": payload,
    }
    return [{"path": path, "content": content} for path, content in files.items()]


def _generate_late_files(rng: random.Random, existing_files: list[dict]) -> list[dict]:
    new_files = _generate_pull_files(rng)
    arrival_times = ["2022-12-01", "2022-12-01 12:00", "2022-12-02", "2022-12-02 23:59"]
    return [
        {
            "path": file["path"],
            "arrived_at": to_datetime(arrived_at),
            "content": rng.choice([file, rng.choice(new_files)])["content"],
        }
        for file in {
            file["path"]: file for file in rng.sample(existing_files + new_files, 20)
        }.values()
        for arrived_at in rng.sample(arrival_times, rng.randint(1, 3))
    ]


def _generate_metrics(
    rng: random.Random, period_col: str, periods: list[date], latest_load_time: str
) -> list[dict]:
    counts = [None, 0, -1, 2, 9]
    load_times = [to_datetime("2022-10-05"), to_datetime(latest_load_time)]
    rows = [
        {
            period_col: period,
            "cnt": rng.choice(counts),
            "dl_updated_at": rng.choice(load_times),
        }
        for period in periods
    ]
    return [
        *rows,
        {
            period_col: date(2022, 1, 1),
            "cnt": 0,
            "dl_updated_at": to_datetime("2022-01-01"),
        },
    ]


def generate_edge_case_tables(
    seed: int, newest_daily_stamp: str = "2022-11-24 06:30"
) -> dict[str, list[dict]]:
    """Generate rows for every table in the extract, keyed by table name."""
    rng = random.Random(seed)
    events = _generate_events(rng)
    staged_rows = _generate_staged_rows(rng, events)
    dau_dates = [date(2022, 9, 1) + 2 * i * DAY for i in range(45)]
    tables = {
        "event_data": events,
        "staged_events": staged_rows,
        "staged_files": _generate_staged_files(rng, staged_rows),
        "pull_files": _generate_pull_files(rng),
        "dau_stored": _generate_metrics(
            rng, "event_date", dau_dates, newest_daily_stamp
        ),
        "mau_stored": _generate_metrics(
            rng,
            "event_month",
            [date(2022, month, 1) for month in range(4, 11)],
            "2022-11-24",
        ),
    }
    return tables | {"late_files": _generate_late_files(rng, tables["pull_files"])}
