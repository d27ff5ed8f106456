"""Small input tables covering edge cases: ties, nulls, boundary values and malformed text.

All data is synthetic, including the corrupted payloads.
"""

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fleetloom.sources.inputs import INPUT_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

DAYS = [dt.date(2023, 11, day) for day in (4, 5, 6, 11, 12)]
# Ten minutes before local midnight on the night daylight saving time ends.
BEFORE_DST_END = dt.datetime(2023, 11, 5, 6, 50, tzinfo=dt.timezone.utc)
TRIP_IDS = range(200_000_000, 200_000_030)

UNPARSEABLE_NUMBERS = [
    None,
    "",
    " ",
    "nan",
    " NaN ",
    "ERR",
    "1,5",
    "0x10",
    "inf",
    "1e999",
    "٣",
    "7\t",
    "1d",
]
EDGE_CASE_FIELD_VALUES = {
    "opd_date": [
        "5-nov-23",
        " 04-NOV-23 ",
        "31-NOV-23",
        "004-NOV-23",
        "12-MAR-23",
        "01-JAN-99",
    ],
    "velocity": ["", "0", "35.7", "35.8", "29.1", "-1", "1e1", ".5"],
    "direction": ["0", "359", "360", "-1", "90.0", "90.5", "+45", "3000000000"],
    "act_time": ["-1", "0", "90000", "8.64e4", "2147483647"],
    "radio_quality": ["schwach ü 𝄞", "nan", 'a "b": 1.50, \\'],
    "schedule_deviation": ["-60", "-61", "300", "300.5"],
    "vehicle_id": [" 7 ", "7.0", "8", "-9223372036854775808"],
}
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"[{}]",
    b"17",
    b'"x"',
    b"null",
    b"{'a': 1}",
    b'{"a":',
]
MALFORMED_PAYLOADS += [
    b"{} {}",
    b"{},{}",
    b"\xff\xfe{}",
    b"one\ntwo\r\n",
    b'{"a":1,"a":null}',
]


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to `output_dir`; tables missing from `tables` are written empty."""
    for name in INPUT_TABLES:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the input table's schema."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[sql_type]
            for name, sql_type in INPUT_TABLES[table_name].items()
        }
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def generate_input_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "breadcrumb_records": _generate_batched_rows(rng, _generate_readings),
        "stop_records": _generate_batched_rows(rng, _generate_stop_reports),
        "topic_messages": _generate_messages(rng),
        "feed_responses": _generate_fetches(
            rng, "response_id", "body", _generate_response_body
        ),
        "stop_pages": _generate_fetches(rng, "page_id", "html", _generate_html_page),
        "stored_breadcrumbs": _assign_random_ids(rng, _generate_tracks(rng)),
        "stored_trips": _assign_random_ids(
            rng, _generate_trip_rows(rng, routes=[0, 0, None])
        ),
        "stored_stops": _assign_random_ids(
            rng, _generate_trip_rows(rng, routes=[1, 1, 1, 2, 3, 4, 5, None])
        ),
    }


def _generate_readings(rng: random.Random, trips: int = 10) -> list[dict]:
    records = []
    for trip_id in rng.sample(TRIP_IDS, trips):
        meters_per_step = rng.choice([0, 40, 40, 40, 30_000])
        for step in range(rng.randint(1, 16)):
            record = {
                "event_no_trip": str(trip_id),
                "event_no_stop": str(trip_id + step // 3),
                "opd_date": "04-NOV-23",
                "vehicle_id": str(trip_id % 4),
                "meters": str(
                    step * meters_per_step - (50 if rng.random() < 0.02 else 0)
                ),
                "act_time": str(86_200 + step // 2 * 100),
                "velocity": str(rng.randint(0, 3)),
                "direction": str(rng.randint(0, 2)),
                "radio_quality": "",
                "gps_longitude": "-119.25",
                "gps_latitude": f"40.8{step // 2}",
                "gps_satellites": str(rng.randint(7, 10)),
                "gps_hdop": rng.choice(["1", "1.0"]),
                "schedule_deviation": str(rng.randint(-200, 400)),
            }
            for field in record:
                if rng.random() < 0.015:
                    record[field] = rng.choice(UNPARSEABLE_NUMBERS)
                elif field in EDGE_CASE_FIELD_VALUES and rng.random() < 0.06:
                    record[field] = rng.choice(EDGE_CASE_FIELD_VALUES[field])
            records.append(record)
    return records + rng.choices(records, k=len(records) // 6)


def _generate_stop_reports(rng: random.Random) -> list[dict]:
    return [
        {
            "trip_id": rng.choice(
                [str(trip_id)] * 8 + [f"{trip_id}.0", "pending", None]
            ),
            "route_num": rng.choice([str(trip_id % 3)] * 5 + ["1.0", "14X", None]),
            "direction": rng.choice(["0", "1"] * 5 + ["1.0", "0.5", "2", None]),
            "service_key": rng.choice(
                ["W", "S", "S", "U"] * 4 + ["w", "W ", "", "nan", None]
            ),
        }
        for trip_id in rng.choices(TRIP_IDS, k=rng.choice([2, 12, 40]))
    ]


def _generate_batched_rows(rng: random.Random, generate_records) -> list[dict]:
    rows = [
        {"batch_id": day, **record}
        for day in rng.sample(DAYS, 5)
        for record in generate_records(rng)
    ]
    rows += [{**row, "batch_id": rng.choice(DAYS)} for row in rng.sample(rows, 8)]
    # Leave large gaps between sequence numbers so that a trip spans several blocks.
    return [{**row, "seq": 20_000 * (index - 5)} for index, row in enumerate(rows)]


def _to_json_record(rng: random.Random, reading: dict) -> dict:
    record = {
        field.upper(): value for field, value in reading.items() if rng.random() > 0.005
    }
    extra_fields = [{}] * 20 + [
        {"meters": "1"},
        {"DIAG": {"METERS": [1, "]"]}},
        {"GPS_SATELLITES": 9},
    ]
    return record | rng.choice(extra_fields)


def _generate_messages(rng: random.Random) -> list[dict]:
    rows, timestamp = [], BEFORE_DST_END
    for key in [b"2023-11-05", b"2023-11-06", None, b"", b"../not a day"]:
        records_by_topic = {
            "breadcrumb_data": [
                _to_json_record(rng, reading) for reading in _generate_readings(rng, 8)
            ],
            "stop_event": _generate_stop_reports(rng),
            "other/topic": [{"trip_id": 1}],
            "": [],
        }
        for topic, records in records_by_topic.items():
            payloads = [
                json.dumps(record, ensure_ascii=False).encode() for record in records
            ]
            for index, payload in enumerate(
                payloads + rng.sample(MALFORMED_PAYLOADS, 5)
            ):
                timestamp += dt.timedelta(
                    seconds=rng.choice([0, 0, 0.25, 3, 10, 10.000001, -4])
                )
                rows.append(
                    {
                        "topic": topic,
                        "msg_partition": index // 40,
                        "msg_offset": 65_300 + len(rows),
                        "msg_time": timestamp,
                        "msg_key": key,
                        "msg_value": payload,
                    }
                )
    return rows + rng.choices(rows, k=60)


def _generate_fetches(
    rng: random.Random, id_column: str, content_column: str, generate_content
) -> list[dict]:
    return [
        {
            id_column: 5 + index * 3,
            "batch_id": rng.choice(DAYS),
            "source_id": rng.randint(1, 2),
            "status": rng.choice([200] * 8 + [206, None]),
            content_column: generate_content(rng),
        }
        for index in range(30)
    ]


def _generate_response_body(rng: random.Random) -> str | None:
    elements = [_to_json_record(rng, reading) for reading in _generate_readings(rng, 2)]
    elements.insert(1, rng.choice([None, 7, '{"METERS": "1"}', [{}], {}, True]))
    body = json.dumps(elements, indent=rng.choice([None, 1]))
    return rng.choice(
        [body] * 14 + [None, "", " [ ] ", "{}", body[:-1], body + "]", "[],[]"]
    )


def _generate_html_page(rng: random.Random) -> str | None:
    sections = []
    for report in _generate_stop_reports(rng):
        cell_texts = [
            "a",
            "",
            " b ",
            *(report[name] for name in ("route_num", "direction")),
        ]
        cell_texts += [f"<i>{report['service_key'] or ''}</i>"]
        cell_texts += [
            rng.choice(["86170", "86200", " 86331", "86250", "", "-2147483648"])
        ]
        cell_texts += [
            rng.choice(["1", "2", "2.0", "x"]),
            *rng.choices([*"039?", "-1"], k=2),
        ]
        cells = [f'<TD class="c1">{text or ""}</TD>\n' for text in cell_texts]
        edge_case_rows = [[cells, cells[:2]], [cells[:5], cells], []]
        rows = rng.choice(
            [[cells]] * 4 + [[cells, cells[::-1], cells]] * 2 + edge_case_rows
        )
        body = "".join(f"<tr>{''.join(row)}</tr>" for row in rows)
        heading = f'<h3 id="n123456789">Run 12\n<b>{report["trip_id"]}</b></h3>'
        sections.append(
            f"{heading}<Table><thead><tr><th>x</th></tr></thead>{body}</table>"
        )
    html = "".join(sections)
    return rng.choice([html] * 8 + [None, "", html + "<h3>Notice</h3>"])


def _generate_tracks(rng: random.Random) -> list[dict]:
    rows = []
    for trip_id in TRIP_IDS[:26]:
        timestamp = BEFORE_DST_END + dt.timedelta(
            seconds=rng.choice([0, 0, 5, 450, 3_900, 7_500, 90_000])
        )
        latitude, longitude = rng.choice(
            [(40.87, -119.28)] * 3 + [(-0.003, -0.003), (9, 179.997)]
        )
        for _ in range(rng.choice([1, 2, 60, 90])):
            timestamp += dt.timedelta(
                seconds=rng.choice([5] * 12 + [0, 0.5, 30, 31, 60, 61])
            )
            speed = rng.choice(
                [0.0, 0.0, 0.0, 2.3, 11.7, rng.uniform(0, 60), 80.0, -1.0]
            )
            latitude += speed and rng.uniform(0, 4e-4)
            longitude = (
                longitude + (speed and rng.uniform(-1e-4, 4e-4)) + 180
            ) % 360 - 180
            row = {
                "trip_id": trip_id,
                "tstamp": timestamp,
                "direction": 40,
                "speed": speed,
            }
            row |= {"latitude": latitude, "longitude": longitude}
            outliers = [
                {"latitude": 0.0, "longitude": 0.0},
                {"latitude": 91.0},
                {"latitude": -90.0},
            ]
            rows.append(
                row | rng.choice([{}] * 90 + outliers + [{name: None} for name in row])
            )
    return rows + rng.choices(rows, k=40)


def _generate_trip_rows(rng: random.Random, routes: list) -> list[dict]:
    service_keys = ["Weekday", "Saturday", "Sunday"] * 3 + [
        "Sunday ",
        "",
        "Public holiday",
        None,
    ]
    return [
        {
            "trip_id": trip_id,
            "route_id": rng.choice(routes),
            "vehicle_id": rng.choice([*range(12), None]),
            "service_key": rng.choice(service_keys),
            "direction": rng.choice([0] * 6 + [1, None]),
        }
        for trip_id in rng.choices([*TRIP_IDS, None], k=70)
    ]


def _assign_random_ids(rng: random.Random, rows: list[dict]) -> list[dict]:
    return [
        {**row, "id": row_id}
        for row, row_id in zip(rows, rng.sample(range(10_000), len(rows)))
    ]
