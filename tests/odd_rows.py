"""Edge-case rows for every input table. All data, including the corrupt text, is synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dockhouse.analytics.weather import HOME_CITY_ID
from dockhouse.queries.inputs import TABLE_SCHEMAS

at = datetime.fromisoformat

_DEFAULT_TRIP = {
    "tripduration": 600,
    "starttime": at("2014-01-20 08:10"),
    "stoptime": at("2014-01-20 08:20"),
    "start_station_id": 9001,
    "start_station_name": "Quay",
    "start_station_latitude": 40.5,
    "start_station_longitude": -73.5,
    "end_station_id": 9002,
    "end_station_name": "Mill",
    "end_station_latitude": 40.51,
    "end_station_longitude": -73.51,
    "bikeid": 7,
    "name": "Annual",
    "usertype": "Subscriber",
    "birth_year": 1980,
    "gender": 1,
}


def make_trip(**overrides) -> dict:
    return _DEFAULT_TRIP | overrides


def make_trip_line(**overrides) -> str:
    """Build a trip CSV record, writing overrides verbatim without quoting or escaping."""
    return ",".join(
        "" if value is None else str(value) for value in make_trip(**overrides).values()
    )


def make_observation(
    time, city_id=HOME_CITY_ID, main="Snow", temp=270.0, **overrides
) -> str:
    weather = [{"id": 600, "main": main, "description": "light snow"}]
    city = {"id": city_id, "name": "Rochester"}
    return json.dumps(
        {"time": time, "city": city, "main": {"temp": temp}, "weather": weather}
        | overrides
    )


def _make_file_rows(
    path: str, lines: list, staged_at: str, **extra_fields
) -> list[dict]:
    """Build one row per line of a staged file, in reverse order and with non-contiguous line numbers."""
    rows = [
        {
            "file_path": path,
            "line_no": 100_000 * n - 5,
            "line": line,
            "staged_at": at(staged_at),
        }
        | extra_fields
        for n, line in enumerate(lines)
    ]
    return rows[::-1]


_TRIP_RECORDS = [
    make_trip_line(),
    make_trip_line(),
    make_trip_line(name='"Annual"', starttime="2014-01-20 08:10:00.000000999"),
    make_trip_line(
        start_station_name='"a ""b"", c"',
        name='""',
        usertype=" NULL ",
        end_station_name="\\",
    ),
    make_trip_line(starttime="2014-03-09 02:30:00", tripduration="-0007"),
    make_trip_line(starttime="2013-11-03 01:15:00", bikeid=None),
    make_trip_line(starttime="2014-01-20 08:40:00", stoptime="2014-09-01 00:00:00.5"),
    make_trip_line(starttime="2014-01-20 09:10:00.000001"),
    make_trip_line(stoptime="2013-10-01 00:00:00.25"),
    make_trip_line(stoptime="2013-01-01 00:00:00.25"),
    "," * 15,
    "," * 16,
    "",
    "   ",
    "\t",
    make_trip_line(name='mis"placed'),
    make_trip_line(name='"open'),
    make_trip_line(tripduration="9223372036854775808"),
    make_trip_line(tripduration="+5"),
    make_trip_line(gender="1 "),
    make_trip_line(gender="1 "),
    make_trip_line(stoptime="2014-02-30 10:00:00"),
    make_trip_line(stoptime="2014-01-20 24:00:00"),
    make_trip_line(starttime="2014-01-20"),
    make_trip_line(end_station_latitude="1e3", bikeid="x"),
]

_DOCUMENTS = [
    make_observation("2013-11-03T05:30:00Z"),
    make_observation("2013-11-03T06:30:00Z", main="Rain"),
    make_observation("2014-01-20T13:10:00Z", main=None),
    make_observation(1390223400, temp="271.5"),
    make_observation("1390226999", city_id=str(HOME_CITY_ID), clouds={"all": 2.5}),
    make_observation(1390227000.0, city_id=HOME_CITY_ID - 0.5, clouds={"all": "-2.5"}),
    make_observation(1390230600, city_id=0).replace('"id": 0', '"id": 5.128638e6'),
    make_observation(1390234200).replace("Rochester", "Roch\\u0065ster"),
    *(make_observation(f"2014-03-09T0{hour}:30:00Z", city_id=1) for hour in range(9)),
    *(make_observation(f"2013-11-03T0{hour}:30:00Z", city_id=1) for hour in range(9)),
    make_observation(0, temp=True),
    make_observation(9_999_999_999, weather=[]),
    make_observation(10_000_000_000, weather={"main": "Fog"}),
    make_observation(1390223400.5, weather=[None, 5, {"id": "7.5", "main": 3}]),
    make_observation("2014-01-20 13:10:00", wind={"deg": "1e2", "speed": [1]}),
    make_observation(
        None, **{"a.b": {'x": 1, "y': [[1, "2"], [], {"": None}]}, "Time": 1}
    ),
    make_observation(1390223400) + " {}",
    make_observation(1390223400) + "]",
    make_observation(1390223400)[:-1] + ', "time": 1}',
    "[1,]",
    "1,2",
    "null",
    '"Rochester"',
    " ",
]

_ORDER_TEMPLATE = (
    "1,2,3,4,{},10.00,{},0.02,N,O,1996-11-30,1996-12-01,1996-12-02,NONE,AIR,{}"
)
_ORDER_RECORDS = [
    _ORDER_TEMPLATE.format("1.005", "-0.015", "é" * 44),
    _ORDER_TEMPLATE.format("9999999999.995", "0.01", "é" * 45),
    _ORDER_TEMPLATE.format(".5", "", '"a,b",extra'),
    _ORDER_TEMPLATE.format("1", "0.02", 'stray"quote'),
    ",,,",
    "",
]

_CATEGORIES = [
    b'{"id": 2.5, "label": null, "Note": "null", "": []}',
    b'[null, [1], {"id": "3", "label": 4}]',
    b"[]",
    b"null",
    b' {"a": {"b": 1, "\\u0062": 2}} ',
    b'{"a": 1, "a": 017}',
    b'{"a": 1, "a": 2} 3',
    b"{'a': 1}",
    b'{"a": NaN}',
    b'{"a": "\t"}',
    b'{"a": "\xff"}',
    b'{"a": "\xed\xa0\x80"}',
    b"  ",
]


def _make_statement(
    version: int,
    table_name: str,
    operation: str,
    committed_at: str,
    retention_days=None,
) -> dict:
    return {
        "version": version,
        "statement_id": f"made-up-{operation}",
        "committed_at": at(committed_at),
        "table_name": table_name,
        "operation": operation,
        "retention_days": retention_days,
    }


def _make_change(row_id: int, version: int, change_type: str = "insert") -> dict:
    values = make_trip(tripduration=version) if change_type == "insert" else {}
    return {"row_id": row_id, "version": version, "change_type": change_type} | values


ROWS = {
    "trips": [
        {},
        {},
        make_trip(),
        make_trip(),
        make_trip(starttime=at("2014-07-26 00:00"), tripduration=1200, birth_year=1930),
        make_trip(
            starttime=at("2014-07-26 00:00:00.000001"),
            tripduration=1000,
            birth_year=1931,
        ),
        make_trip(starttime=at("2014-07-29 00:00"), tripduration=None, birth_year=2050),
        make_trip(
            starttime=at("2014-07-30 00:00"),
            start_station_latitude=1e308,
            end_station_latitude=-1e308,
        ),
        make_trip(
            starttime=at("2014-07-30 00:00:00.000001"),
            end_station_latitude=float("nan"),
        ),
        make_trip(
            starttime=at("2013-11-03 01:45"), name="", usertype=' a,"b"\\\r\n\rc\n '
        ),
        make_trip(
            starttime=at("2014-03-09 02:30"),
            name="NULL",
            start_station_longitude=float("-inf"),
        ),
        make_trip(
            starttime=at("1901-01-01 00:30"), start_station_id=9003, end_station_id=None
        ),
        make_trip(
            starttime=at("2300-01-01 00:30"), start_station_id=-4, end_station_id=-4
        ),
    ],
    "trip_lines": [
        *_make_file_rows(
            "trips/a+b %20 [1]{x,y}*?#é.csv", _TRIP_RECORDS, "2014-06-01 00:00"
        ),
        *_make_file_rows(
            "trips/_hidden/.copy:1.csv.gz", _TRIP_RECORDS, "2014-06-01 00:00"
        ),
        *_make_file_rows(
            "trips/day=1/turned.GZ", _TRIP_RECORDS[::-1], "2014-06-01 00:00:00.000001"
        ),
        *_make_file_rows("blank.bz2", ["", " "], "2014-03-09 02:30"),
    ],
    "feed_lines": [
        *_make_file_rows(
            "incoming/twice.csv",
            _TRIP_RECORDS,
            "2014-05-01",
            notified_at=at("2014-06-01"),
        )
        * 2,
        *_make_file_rows(
            "incoming/lost notice.csv.gz",
            [make_trip_line(tripduration=601)],
            "2014-05-01",
        ),
        *_make_file_rows(
            "incoming/early notice.csv",
            [make_trip_line()],
            "2014-06-02",
            notified_at=at("2014-05-01"),
        ),
        *_make_file_rows(
            "incoming/blank.csv", [""], "2014-05-01", notified_at=at("2014-05-02")
        ),
    ],
    "weather_lines": [
        *_make_file_rows("weather/odd one.json", _DOCUMENTS, "2014-02-01"),
        *_make_file_rows("blank.bz2", [""], "2014-02-01"),
    ],
    "ext_order_lines": [
        *_make_file_rows(
            "external_table/1996/11/30/cell_4_7 +1.csv",
            _ORDER_RECORDS,
            "1996-12-02 00:00",
        ),
        *_make_file_rows(
            "external_table/1996/02/30/cell_4_x.csv.gz", _ORDER_RECORDS, "1996-12-03"
        ),
        *_make_file_rows(
            "external_table/1996-11-30/cell_4_7.csv", _ORDER_RECORDS, "1996-12-01"
        ),
        *_make_file_rows(
            "external_table/1997/01/01/early.csv", _ORDER_RECORDS, "1996-12-01"
        ),
        *_make_file_rows("external_table/1997/01/01/blank.csv", [""], "1996-12-03"),
        *_make_file_rows("short.csv", _ORDER_RECORDS, "1996-12-03"),
    ],
    "upload_lines": [
        *_make_file_rows(
            "result00001.csv.gz", ["a", "a,b", 'a,b"', ",,,,,,"], "2014-01-01"
        ),
        *_make_file_rows("uploads/x/pair.csv", ["1,2,3,4,5,6,7"], "2014-01-01"),
        *_make_file_rows(
            "uploads/x/pair.csv.gz",
            [",,,,,,", '"","""",",", NULL ,\\,007,語', ""],
            "2014-01-01",
        ),
    ],
    "category_lines": _make_file_rows(
        "uploads/json/odd.json", _CATEGORIES, "2014-01-01"
    ),
    "table_statements": [
        _make_statement(9001, "side_table", "insert", "2014-01-01"),
        _make_statement(9003, "side_table", "delete", "2014-08-10"),
        _make_statement(9004, "side_table", "insert", "2014-08-10"),
        _make_statement(9005, "side_table", "retention", "2014-08-10"),
        _make_statement(9006, "empty_table", "delete", "2014-08-20"),
    ],
    "trip_changes": [
        *[_make_change(1, 9001), _make_change(1, 9003, "delete"), _make_change(1, 9004)]
        * 2,
        _make_change(2, 9001),
        _make_change(2, 9003, "delete"),
        _make_change(3, 9003, "delete"),
        _make_change(4, 9002),
        _make_change(5, 9001),
        _make_change(5, 9004),
    ],
    "proc_calls": [
        {"call_id": -n, "called_at": at("2014-01-01"), "float_param": value}
        for n, value in enumerate(
            [
                None,
                4.0,
                4.00000001,
                4.00000005,
                9999999.99999994,
                9999999.99999995,
                1e300,
                float("nan"),
            ],
            start=1,
        )
    ],
}


def write_tables(source: Path, target: Path) -> str:
    for name in TABLE_SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(ROWS[name], table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target / f"{name}.parquet"
        )
    return str(target)


def write_empty_tables(source: Path, target: Path) -> str:
    for name in TABLE_SCHEMAS:
        pq.write_table(
            pq.read_table(source / f"{name}.parquet").slice(0, 0),
            target / f"{name}.parquet",
        )
    return str(target)
