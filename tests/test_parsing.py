"""Test CSV, JSON and time expressions against pure-Python references. All malformed input is synthetic."""

import itertools
import json
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from dockhouse import CsvFormat, JsonFormat
from dockhouse.functions import clock
from dockhouse.functions.documents import may_contain, value_at
from dockhouse.functions.fields import typed_field, fit
from dockhouse.functions.quoting import literal
from dockhouse.operators.json_shape import profile_json_paths
from tests.by_hand import (
    reference_json_reject_reason,
    reference_split_csv,
    iter_typed_paths,
)
from tests.compare import assert_same_rows, rows
from tests.helpers import create_df

at = datetime.fromisoformat


@pytest.mark.parametrize("delimiter", [",", "|", "\t"])
def test_csv_split_matches_reference_for_all_short_records(spark, delimiter):
    alphabet = f'a"{delimiter}'
    lines = [
        "".join(chars)
        for length in range(1, 9)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    split_df = CsvFormat(delimiter).split(
        create_df(spark, "line string", [(line,) for line in lines])
    )
    actual = rows(
        split_df.selectExpr(
            "line", "array_size(fields)", *(typed_field(n) for n in range(1, 10))
        )
    )
    assert len(actual) == len(lines)
    for line, count, *fields in actual:
        assert (None if count is None else fields[:count]) == reference_split_csv(
            line, delimiter
        ), line


def test_very_long_fields_are_not_truncated(spark):
    text = 'a",' * 200_000
    line = '"' + text.replace('"', '""') + '"' + ",b" * 50_000
    split_df = CsvFormat().split(create_df(spark, "line string", [(line,)]))
    assert rows(split_df.selectExpr(typed_field(1), "size(fields)")) == [(text, 50_001)]


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfitting"),
    [
        (
            "bigint",
            {"-007": -7, str(-(2**63)): -(2**63)},
            [str(2**63), "+1", " 1", "1.0", "1\n", "٣", "-"],
        ),
        ("double", {"-1.50": -1.5, "3": 3.0}, ["1.", ".5", "1e3", "NaN", "1d"]),
        (
            "decimal(4,2)",
            {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01")},
            ["99.995"],
        ),
        (
            "date",
            {"2012-02-29": date(2012, 2, 29)},
            ["2013-02-29", "2013-2-1", "2013", "0000-01-01"],
        ),
        (
            "timestamp_ntz",
            {"2014-03-09 02:30:00.123456999": at("2014-03-09 02:30:00.123456")},
            [
                "2014-01-01 24:00:00",
                "2014-01-01T10:00:00",
                "2014-01-01 10:00:00.1234567890",
            ],
        ),
        ("varchar(2)", {"😀é": "😀é", "  ": "  "}, ["abc", "ab "]),
    ],
)
def test_strict_cast_parses_valid_fields_and_nulls_invalid_ones(
    spark, data_type, fitting, unfitting
):
    text_df = create_df(
        spark, "text string", [(text,) for text in [*fitting, *unfitting]]
    )
    assert dict(
        rows(text_df.selectExpr("text", fit("text", data_type)))
    ) == fitting | dict.fromkeys(unfitting)


def mangled_documents() -> list[str]:
    rng = random.Random(1)
    nested_json = (
        '{"a": 1, "ab": [10, -2.5e1, "x\\"y:", null], "c": {"a": true, "": {}}}'
    )
    seeds = [nested_json, "[1, [2]]", '"a"', "10"]
    lines = set(seeds)
    for _ in range(20_000):
        chars = list(rng.choice(seeds))
        for _ in range(rng.randint(1, 2)):
            start = rng.randint(0, len(chars))
            chars[start : start + rng.randint(0, 1)] = rng.choice(
                ["", *"{}[]\",:\\0-.e '/\t"]
            )
        lines.add("".join(chars))
    return sorted(line for line in lines if line.strip(" "))


def test_json_reject_reasons_match_strict_parser(spark):
    lines = mangled_documents()
    validated_df = JsonFormat().examine(
        create_df(spark, "line string", [(line,) for line in lines])
    )
    expected = [(line, reference_json_reject_reason(line)) for line in lines]
    assert {reject_reason for _, reject_reason in expected} == {
        None,
        "bad_syntax",
        "duplicate_key",
    }
    assert_same_rows(validated_df.select("line", "reject_reason"), expected)


def test_json_path_profile_matches_reference_at_any_depth(spark):
    lines = [
        line
        for line in mangled_documents()
        if reference_json_reject_reason(line) is None
    ]
    lines += [
        '{"k": [' * 60 + "1" + "]}" * 60,
        json.dumps({"long": ["a\\"] * 20_000}),
    ] * 2
    paths_per_document = [list(iter_typed_paths(json.loads(line))) for line in lines]
    value_counts = Counter(entry for paths in paths_per_document for entry in paths)
    document_counts = Counter(
        entry for paths in paths_per_document for entry in set(paths)
    )
    profile_df = profile_json_paths(
        create_df(spark, "line string", [(line,) for line in lines])
    )
    assert_same_rows(
        profile_df,
        [
            (*entry, count, document_counts[entry])
            for entry, count in value_counts.items()
        ],
    )


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        ("string", {'"5"': "5", '""': ""}, ["5", "true", "null", "[]", "{}"]),
        (
            "double",
            {"1e2": 100.0, '"-2.5"': -2.5},
            ['"1e2"', '" 1"', '"NaN"', "true", "[1]"],
        ),
        (
            "bigint",
            {"2.5": 3, '"-2.5"': -3, "2.4": 2, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "1e99", "false"],
        ),
        (
            "timestamp_ntz",
            {
                "0": at("1970-01-01"),
                '"60"': at("1970-01-01 00:01"),
                '"2014-03-09T02:30:00Z"': at("2014-03-09 02:30"),
            },
            [
                "-1",
                "0.5",
                "10000000000",
                "1e400",
                "true",
                '"2014-02-30T00:00:00Z"',
                '"2014-01-01"',
            ],
        ),
    ],
)
def test_value_at_extracts_only_type_compatible_values(
    spark, data_type, readable, unreadable
):
    documents_df = JsonFormat().documents(
        create_df(spark, "line string", [(v,) for v in [*readable, *unreadable]])
    )
    values_df = documents_df.selectExpr("line", value_at("document", "$", data_type))
    assert dict(rows(values_df)) == readable | dict.fromkeys(unreadable)


def test_may_contain_prefilter_accepts_all_representations_of_a_value(spark):
    representations = ["1000", "999.5", "1000.4", "1e3", "10.0E2", '"1\\u003000"']
    lines_df = create_df(
        spark, "line string", [(text,) for text in [*representations, "100", "2.5"]]
    )
    assert_same_rows(
        lines_df.filter(may_contain("line", 1000)),
        [(text,) for text in representations],
    )


def test_hour_24_parses_as_next_midnight():
    assert clock.parse_timestamp("2013-12-31 24:00:00.000") == at("2014-01-01")
    for invalid_timestamp in ["2013-12-31 24:00:01", "2014-01-01 10:00+02:00"]:
        with pytest.raises(ValueError):
            clock.parse_timestamp(invalid_timestamp)


def test_wall_clock_arithmetic_ignores_dst_transition(spark):
    start = clock.timestamp_literal("2014-03-09 02:30:00.5")
    end = clock.timestamp_literal("2014-03-09 03:30")
    actual_df = spark.range(1).selectExpr(
        clock.hour_start(start),
        clock.whole_seconds_between(start, end),
        clock.whole_seconds_between(end, start),
    )
    assert rows(actual_df) == [(at("2014-03-09 02:00"), 3599, -3600)]


def test_sql_literals_round_trip(spark):
    text = "it's \\ ${spark.app.name} \\% \\u0041 {x} -- \n"
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text
