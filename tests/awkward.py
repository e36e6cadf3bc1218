"""Small synthetic test tables with deliberately malformed text and many edge cases.

One site holds about a third of the readings, ``seq`` differs from arrival order, and gaps and
delays fall exactly on, just under and just over each threshold that the jobs use.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from penstock.schema import READING_FIELDS

START = datetime(2026, 3, 29, 20)
SKEWED_SITE = "PS1"
EDGE_CASE_SITES = (
    "ps1",
    "PS1 ",
    "NA",
    " ",
    "007",
    'a,"b"\\',
    "x\ny",
    "Ŵ/=%",
    "\U0001f30a",
    "～",
)
SITES = (SKEWED_SITE, "PS2", "SR1", "CS1", "WW1", *EDGE_CASE_SITES)

_TICK = timedelta(microseconds=1)
_MINUTE = timedelta(minutes=1)
_NAN = math.nan
_TEXT = pa.string()
_NUMBER = pa.float64()
_ID = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_BAD_NUMBERS = (
    None,
    "",
    "NaN",
    "-1",
    "1,5",
    "1.5d",
    "Infinity",
    "1e999",
    "0x1p0",
    "\t1",
    "٣",
    ".",
)
_BAD_TIMES = (
    None,
    "",
    "N/A",
    "2026-02-30 00:00:00",
    "30/03/2026 10:15",
    "2026-03-30 24:00:00",
)
_BAD_STATUSES = (
    None,
    "",
    " ",
    "ON\t",
    "AUTO\xa0",
    "FAULT",
    "None",
    " on ",
    "auto",
    "a\r\nb\r",
)

# One typical location, plus edge cases for a latitude/longitude grid.
_BASE_COORDINATES = (
    (52.0, -1.0),
    (0.0, 180.0),
    (89.9995, 10.0),
    (0.0, 0.0),
    (-33.0, -179.9995),
)

SCHEMAS = {
    "scada_readings": {
        "seq": _ID,
        **dict.fromkeys(READING_FIELDS, _TEXT),
        "received_at": _TIME,
    },
    "logger_readings": {
        "site_id": _TEXT,
        "timestamp": _TIME,
        **dict.fromkeys(("level_m", "flow_lps", "battery_v"), _NUMBER),
    },
    "station_responses": {
        "response_id": _ID,
        "url": _TEXT,
        "fetched_at": _TIME,
        "http_status": pa.int32(),
        "body": _TEXT,
    },
    "station_records": {
        "record_id": _ID,
        **dict.fromkeys(("station_id", "station_name", "latitude", "longitude"), _TEXT),
        **dict.fromkeys(("river_name", "catchment_name", "town"), _TEXT),
        "latest_reading": _NUMBER,
        "latest_reading_time": _TIME,
    },
    "site_register": {
        "entry_id": _ID,
        **dict.fromkeys(("site_id", "site_name", "operating_area"), _TEXT),
        **dict.fromkeys(("latitude", "longitude"), _NUMBER),
        "updated_at": _TIME,
    },
    "site_limits": {
        "limit_id": _ID,
        "site_id": _TEXT,
        "valid_from": _TIME,
        **dict.fromkeys(("rise_limit_m", "high_limit_m"), _NUMBER),
    },
    "fault_reports": {
        "report_id": _ID,
        "site_id": _TEXT,
        **dict.fromkeys(("started_at", "ended_at"), _TIME),
        **dict.fromkeys(("fault_type", "crew_notes"), _TEXT),
    },
    "quality_rules": {
        **dict.fromkeys(("rule_name", "target_column", "check_kind"), _TEXT),
        **dict.fromkeys(("min_value", "max_value"), _NUMBER),
        "allowed_values": pa.list_(_TEXT),
    },
    "scada_files": {
        "file_id": _ID,
        "file_name": _TEXT,
        "received_at": _TIME,
        "csv_text": _TEXT,
    },
    "grid_pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
}

_RULES = [
    ("site", "site_id", "required", None, None, None),
    ("Level", "level_m", "range", 0.0, 2.0, None),
    ("flow", "flow_lps", "range", _NAN, None, None),
    ("état", "pump_status", "one_of", None, None, ["ON", None, ""]),
    ("nothing", "source_system", "one_of", None, None, None),
    ("other kind", "site_id", "pattern", None, None, None),
    ("other column", "seq", "range", 5.0, 6.0, None),
    ("other case", "SITE_ID", "required", None, None, None),
]

_HEADER = ",".join(READING_FIELDS)
_UPLOADS = [
    None,
    "",
    "\N{BYTE ORDER MARK}\r\n\n",
    f"{_HEADER}\n",
    "\N{BYTE ORDER MARK}"
    f"{_HEADER}\r\nA,2026-03-30 00:00:00,1,2.5,-3,ON,x\r\n\r\nB,,+2,1e3,NA\r\n,,,,,,,,9",
    '\npump_status,"site_id",level_m,flow_lps,timestamp,level_m\n"a,b","""q""","NA", 1 ,"",7\n \n',
    "site_id;timestamp\nA;B",
    f"{_HEADER.upper()},flag,big,\n1,2,3,4,5,6,7,TRUE,9223372036854775808,x\n,,,,,,,false,1,\ry",
]

_PAGES = [
    None,
    "<p>no table</p>",
    "<table><tr><th>x</th></tr><tr><td> 2 </td><td><b>#</b> <i>2</i></td><td>-0</td></tr></table>"
    "<TABLE><TR class=\"a>b\"><TD a='>'>+07</TD><th>h</th><td></td><td\n>1</td\n></TR></TABLE>",
    "<tr></tr><!-- <tr><td>1</td></tr> --><tr></tr><script>'<tr><td>x</td></tr>'</script><track>"
    "<tr><td>1.5</td><td>&nbsp;&amp;lt;&#9608;&#x1F30A;&apos; </td><td>3</td></tr>"
    "<tr><td>1</td><td>a < b <> c &lt;br&gt; d<!-- </td> -->e</td><td>9223372036854775807</td></tr>"
    "<tr><td>9223372036854775808</td><td>m</td><td>٣</td></tr><tr><td>1</td><td>2</td></tr>",
]

_INVALID_BODIES = (
    None,
    "",
    "<html>",
    "{}",
    '{"items": []}',
    '{"items": {"a": 1}}',
    '{"items": "[1]"}',
    '{"meta": {"items": [1]}}',
    '[{"items": [1]}]',
    '{"items": [{"stationReference": "cut',
    '{"items": [{"stationReference": "tail"}]} x',
    '{"items": [{"stationReference": "two"}]},{}',
    '{"items": [{"stationReference": "closed"}]},5]',
    "{'items': [{'stationReference': 'quotes'}]}",
)
_EDGE_CASE_BODY = """ {"items": [1, "{\\"a\\": 1}", null, [2], {},
    {"stationReference": 17, "label": ["é", "b"], "lat": " 5e1 ", "long": [1], "town": true,
     "a.b": 1, "a": {"b": "later", "c": {}, "d": {"e": {"f": null}}}, "": {"": false},
     "measures": [{"latestReading": {"value": 1}}]}]}
"""


def _random_timestamp_string(timestamp: datetime, rng: random.Random) -> str:
    return rng.choice(
        [
            str(timestamp),
            f" {timestamp} ",
            f"{timestamp.isoformat(timespec='microseconds')}789Z",
            f"{(timestamp + 60 * _MINUTE).isoformat()}+01:00",
            f"{(timestamp - 30 * _MINUTE).isoformat()}-00:30",
        ]
    )


def _moments(site: str, rng: random.Random) -> list[datetime]:
    steps = [15 * _MINUTE] * 8 + [
        _TICK,
        15 * _MINUTE - _TICK,
        30 * _MINUTE,
        60 * _MINUTE,
    ]
    if site == SKEWED_SITE:
        steps = steps + [timedelta(milliseconds=250), _MINUTE] * 14
        count = 900
    else:
        steps = [*steps, 60 * _MINUTE + _TICK, 240 * _MINUTE]
        count = 110
    timestamps = [START]
    for _ in range(count):
        timestamps.append(timestamps[-1] + rng.choice(steps))
    clock_resets = [datetime(1969, 12, 31, 23, 59, 59, 500_000), datetime(2000, 1, 1)]
    return timestamps + (clock_resets if site in (SKEWED_SITE, "SR1") else [])


def _generate_message(
    site: str, timestamp: datetime, level: str, rng: random.Random
) -> tuple:
    def maybe_corrupt(value: str | None, bad_values: tuple) -> str | None:
        return rng.choice(bad_values) if rng.random() < 0.03 else value

    delays = [0 * _MINUTE] * 14 + [
        _MINUTE,
        119 * _MINUTE,
        120 * _MINUTE,
        120 * _MINUTE + _TICK,
    ]
    delay = rng.choice([*delays, -_TICK, 1440 * _MINUTE])
    return (
        maybe_corrupt(site, (None, "", "null")),
        maybe_corrupt(_random_timestamp_string(timestamp, rng), _BAD_TIMES),
        maybe_corrupt(level, _BAD_NUMBERS),
        maybe_corrupt(rng.choice(["0", "30.125", "+.5", "12.", "4e1"]), _BAD_NUMBERS),
        maybe_corrupt(rng.choice(["2.5", "-0.0", "1.015"]), _BAD_NUMBERS),
        maybe_corrupt(rng.choice(["ON", "ON", "OFF", "AUTO"]), _BAD_STATUSES),
        rng.choice(["north", "north", "radio_rtu", "Radio_rtu", "#", "", None]),
        min(max(timestamp + delay, START), START + timedelta(days=3)),
    )


def _generate_readings(rng: random.Random) -> list[tuple]:
    levels = [
        "1.2",
        "1.6",
        "2.0",
        " 2.01 ",
        "2.4005",
        "245e-2",
        "2.955",
        "0",
        "-0.0",
        "1.255",
    ]
    messages = []
    for site in SITES:
        level = levels[0]
        for i, timestamp in enumerate(_moments(site, rng)):
            is_stuck = site == SKEWED_SITE and 200 < i < 500
            if is_stuck:
                level = "2.5"
            elif rng.random() < 0.6:
                level = (
                    rng.choice(levels)
                    if rng.random() < 0.98
                    else f"{rng.uniform(5, 99)}"
                )
            messages.append(_generate_message(site, timestamp, level, rng))
            while rng.random() < 0.12:
                duplicate_level = level if is_stuck else rng.choice(levels)
                messages.append(
                    _generate_message(site, timestamp, duplicate_level, rng)
                )
    messages.sort(key=lambda message: message[-1] + rng.expovariate(1 / 40) * _MINUTE)
    rows = [(3 * i - 100, *message) for i, message in enumerate(messages)]
    return rng.sample(rows, len(rows))


def _generate_coordinates(rng: random.Random, jitter: float) -> tuple[float, float]:
    latitude, longitude = rng.choice(_BASE_COORDINATES)
    dlat = rng.uniform(-jitter, jitter)
    dlon = rng.uniform(-jitter, jitter)
    return round(min(latitude + dlat, 90), 8), round(
        (longitude + dlon + 180) % 360 - 180, 8
    )


def _generate_responses(rng: random.Random) -> list[tuple]:
    coords = [
        _generate_coordinates(rng, rng.choice([0, 1e-4, 0.004, 0.004, 0.2]))
        for _ in range(600)
    ]
    coords += [(10.0, 10 + 0.0008 * step) for step in range(40)] + [
        (90.5, 0.0),
        ("north", 0.0),
    ]

    def make_item(index: int) -> dict:
        reading = {
            "value": rng.choice([0.5, 1.25, "0.75", "n/a", [1], None]),
            "dateTime": _random_timestamp_string(
                START + 720 * _MINUTE * rng.randrange(4), rng
            ),
        }
        fields = {
            "stationReference": f"G{index}",
            "label": f"Gauge {rng.randrange(3)}",
            "lat": coords[index][0],
            "long": coords[index][1],
            "measures": {"latestReading": reading},
        }
        return {key: value for key, value in fields.items() if rng.random() < 0.99}

    def make_body() -> str:
        return json.dumps(
            {"items": [make_item(rng.randrange(len(coords))) for _ in range(500)]}
        )

    responses = [
        (status, make_body()) for status in (200, 200, 200, 200, 200, 399, 400, None)
    ]
    responses += [(200, body) for body in (*_INVALID_BODIES, _EDGE_CASE_BODY)]
    return [
        (
            i,
            "https://gauges.example/list",
            START + timedelta(rng.randrange(3)),
            *response,
        )
        for i, response in enumerate(rng.sample(responses, len(responses)))
    ]


def _generate_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def random_site() -> str:
        return choice([*SITES[:-2], *[SKEWED_SITE] * 6, "unknown"])

    def random_timestamp() -> datetime:
        return START + 15 * _MINUTE * rng.randrange(-4, 260)

    def make_site_entry(entry_id: int) -> tuple:
        coords = choice(
            [(52.0, -1.0), (52.0, -1.0), (_NAN, 0.0), (None, 1.0), (4e5, 3e5)]
        )
        return (
            entry_id,
            random_site(),
            choice(["a", None]),
            choice(["North", "North", "", None]),
            *coords,
        )

    def make_fault_report(report_id: int) -> tuple:
        start = random_timestamp()
        fault_type = choice(["pump_failure", "pump_failure", "blockage", None])
        end = choice(
            [None, start, start - _TICK, start + 180 * _MINUTE, start + timedelta(2)]
        )
        return (
            report_id,
            choice([random_site()] * 9 + [None]),
            choice([start] * 9 + [None]),
            end,
            fault_type,
            "",
        )

    def make_station_record(record_id: int) -> tuple:
        station_id = choice([f"S{rng.randrange(60)}"] * 6 + [None, "", "NA"])
        latitude = choice(["90", "-90", " 1e1 ", "52.1", "90.01", "north", None])
        longitude = choice(["180", "-180", "0", "-180.5", "NaN"])
        location = (choice(["name", " ", None]), latitude, longitude, "", None, "town")
        return (
            record_id,
            station_id,
            *location,
            choice([1.0, _NAN, math.inf, None]),
            choice([START, None]),
        )

    values = [0.125, 1.015, -2.675, 0.004, -999.0, _NAN, math.inf, None]
    reports = [make_fault_report(i) for i in range(80)]
    return {
        "scada_readings": _generate_readings(rng),
        "logger_readings": [
            (
                choice([random_site(), "", None]),
                choice([random_timestamp(), None]),
                *(choice(values) for _ in range(3)),
            )
            for _ in range(60)
        ],
        "station_responses": _generate_responses(rng),
        "station_records": [
            make_station_record(i) for i in rng.sample(range(150), 150)
        ],
        "site_register": [
            *(
                (*make_site_entry(i), START - timedelta(rng.randrange(40)))
                for i in range(150)
            ),
            *(
                (
                    200 + i,
                    f"R{i}",
                    "r",
                    "South",
                    *_generate_coordinates(rng, 0.1),
                    START,
                )
                for i in range(150)
            ),
            (999, SKEWED_SITE, "busy", "North", 52.001, -1.001, START),
        ],
        "site_limits": [
            (
                i,
                random_site(),
                random_timestamp(),
                choice([0.1, 0.8, _NAN, None]),
                choice([1.0, 2.45, None]),
            )
            for i in rng.sample(range(200), 200)
        ],
        "fault_reports": reports + reports[:9],
        "quality_rules": _RULES,
        "scada_files": [(i, "a.csv", START, text) for i, text in enumerate(_UPLOADS)],
        "grid_pages": [(i, "plan", html) for i, html in enumerate(_PAGES)],
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]] | None = None) -> str:
    """Write every table as Parquet, using edge-case data by default. Omitted tables are empty."""
    tables = _generate_tables(random.Random(7)) if tables is None else tables
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
