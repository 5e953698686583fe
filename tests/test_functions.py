"""Test column expressions against Python's hashing, parsing and quoting."""

from __future__ import annotations

import hashlib
import json
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.odd_cloud import MALFORMED_PAYLOADS, TEXTS
from tests.support import assert_same_rows, at, audit_row, final_plan, write_tables
from tracekiln.functions import literals, times
from tracekiln.functions.columns import first_non_empty
from tracekiln.functions.masking import Masker, mask_column
from tracekiln.functions.payload import FLAG, LONG, TEXT, TIME
from tracekiln.functions.racks import extract_rack
from tracekiln.options import RACK_PATTERN, TraceOptions
from tracekiln.quality.drift import profile_payloads
from tracekiln.quality.logs import read_validated_logs, validate
from tracekiln.sinks.quarantine import Quarantine
from tracekiln.sources.audit import Log, decode
from tracekiln.sources.tables import SCHEMAS

# Java and Python agree on which of these are printable, regardless of their Unicode versions.
CHARACTERS = st.characters(max_codepoint=0x2FF) | st.sampled_from(
    "\u2028\ufeff\ue000漢😀\U000e0001"
)


def evaluate(spark, expression, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def decoded(spark, payloads, **fields) -> list:
    rows = [
        (audit_id, "site", "INSERT", at(0), text)
        for audit_id, text in enumerate(payloads)
    ]
    raw_df = spark.createDataFrame(rows, SCHEMAS["audit_actions"])
    return decode(raw_df, Log("", "", fields)).collect()


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            LONG,
            {"4": 4, '"4"': 4, '"007"': 7, "-4": -4, "9223372036854775807": 2**63 - 1},
        ),
        (
            LONG,
            dict.fromkeys(
                ['"-4"', "4.0", "1e3", '" 4"', '"4\\n"', '""', "true", str(2**63)]
            ),
        ),
        (FLAG, dict.fromkeys(["1", "1.0", "true"], True)),
        (
            FLAG,
            dict.fromkeys(['"1"', '"true"', "2", "0", "null", "false", "[1]"], False),
        ),
        (TEXT, {'" a\\n\\u00e9\\""': ' a\né"', '""': "", "null": None}),
        (
            TIME,
            {'"2024-03-10T02:30:00.25-06:00"': datetime(2024, 3, 10, 2, 30, 0, 250000)},
        ),
        (
            TIME,
            dict.fromkeys(
                ['"2024-01-01 00:00:00"', '"2024-01-01T00:00:00.000000Z"'], at(0)
            ),
        ),
        (
            TIME,
            dict.fromkeys(
                ['"n/a"', '"2024-01-01"', '"2023-02-29 00:00:00"', "1704067200"]
            ),
        ),
        (
            TIME,
            dict.fromkeys(['"0000-00-00 00:00:00"', '"2024-01-01 00:00:00.1234567"']),
        ),
    ],
)
def test_decodes_payload_fields_by_type(spark, kind, cases):
    rows = decoded(spark, [f'{{"other": 1, "x": {text}}}' for text in cases], x=kind)
    assert [(row.readable, row.x) for row in rows] == [
        (True, value) for value in cases.values()
    ]


def test_payload_must_be_a_single_complete_json_object(spark):
    # Synthetic payloads, deliberately malformed for this test.
    valid = '{"id": 1, "a": [1, {"b": null}], "c": "x]"}'
    malformed = [
        *MALFORMED_PAYLOADS,
        valid + valid,
        f"{valid},{valid}",
        f"{valid}]",
        '{"id": NaN}',
        '{"c": "\n"}',
    ]
    malformed += ['{"id":1},null] junk', '{"id":1},{"_end":""}]']
    malformed += [valid[:length] for length in range(len(valid))]
    rows = decoded(spark, malformed, id=LONG)
    assert {(row.readable, row.id) for row in rows} == {(False, None)}
    assert [row.raw_text for row in rows] == malformed
    rows = decoded(spark, [f" {valid}\n", "{}", '{"id": 1, "id": 2}'], id=LONG)
    assert [(row.readable, row.id) for row in rows] == [
        (True, 1),
        (True, None),
        (True, 2),
    ]


def test_resolves_json_types_with_duplicate_nested_and_escaped_keys(spark):
    cases = {
        '{"id":"-3","x":{"id":-1}}': (None, False),
        '{"\\u0069d":-8,"on":1}': (-8, True),
        '{"id":-3,"id":"-3","on":true,"on":"true"}': (None, False),
        '{"on":{"a":1,"a":2},"id":4}': (4, False),
    }
    rows = decoded(spark, cases, id=LONG, on=FLAG)
    assert [(row.readable, row.id, row.on) for row in rows] == [
        (True, *c) for c in cases.values()
    ]


def test_decoding_validation_and_profiling_agree_on_readable_payloads(spark, tmp_path):
    # The last payload is deliberately malformed.
    payloads = [
        '{"id":4,"x":{"a":1,"a":2}}',
        '{"id":1e999}',
        '{"id":"4","":"\\""}',
        "{},null] x",
    ]
    rows = [
        audit_row(audit_id) | {"data": text} for audit_id, text in enumerate(payloads)
    ]
    logs = read_validated_logs(
        spark, write_tables(tmp_path, audit_actions=rows), ["audit_actions"]
    )
    assert [row.readable for row in decoded(spark, payloads, id=LONG)] == [
        True,
        True,
        True,
        False,
    ]
    assert validate(logs, Quarantine(str(tmp_path))).first().unreadable == 1
    assert_same_rows(
        profile_payloads(logs).select("payload_key", "json_type", "share"),
        [("id", "number", 2 / 3), ("x", "object", 1 / 3)]
        + [(key, "string", 1 / 3) for key in ("id", "")],
    )


def test_masked_values_match_hashlib(spark):
    values = ["h1", " é😀\n"]
    assert (
        evaluate(spark, Masker(salt="pepper"), values)[0]
        == "eaeeb9c38ec27abe9825e97a389326ad"
    )
    for masker, algorithm, salt, length in [
        (Masker(salt=b"\xff\x00"), "sha256", b"\xff\x00", 32),
        (Masker("sha1-raw"), "sha1", b"", None),
        (Masker("sha1-raw", "s"), "sha1", b"s", None),
        (Masker("md5", "s"), "md5", b"s", None),
        (Masker("sha512", "s", truncate=10), "sha512", b"s", 10),
    ]:
        expected = [
            hashlib.new(algorithm, salt + text.encode()).hexdigest()[:length]
            for text in values
        ]
        assert evaluate(spark, masker, values) == expected


def test_missing_values_are_not_hashed(spark):
    assert evaluate(spark, lambda col: mask_column(col, Masker()), ["", None]) == [
        "",
        "",
    ]
    assert evaluate(
        spark, lambda col: mask_column(col, Masker("none")), ["h1", None]
    ) == ["h1", ""]


def test_salt_does_not_leak_into_query_plan_or_repr(spark, capsys):
    # The salt is a dummy value for this test.
    options = TraceOptions(masker=Masker(salt="hush"))
    masked_col = mask_column(F.col("id").cast("string"), options.masker)
    df = spark.range(1).select(masked_col)
    df.explain(True)
    output = (
        capsys.readouterr().out + final_plan(df) + repr(options) + options.fingerprint()
    )
    assert "sha2(" in output
    assert "hush" not in output and b"hush".hex() not in output.lower()


@pytest.mark.parametrize(
    "build",
    [
        lambda: Masker("rot13"),
        lambda: TraceOptions(start="soon"),
        lambda: TraceOptions(start="2024-02-01", end="2024-01-01"),
        lambda: TraceOptions(property_names=()),
        lambda: TraceOptions(rack_property="rack"),
        lambda: TraceOptions().fingerprint(),
    ],
)
def test_invalid_options_are_rejected(build):
    with pytest.raises(ValueError):
        build()


def test_time_functions_ignore_session_time_zone(spark):
    dst_gap_times = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 2, 30, 0, 120000),
    ]

    def evaluate_in_gap(expression):
        return evaluate(spark, expression, dst_gap_times, "timestamp_ntz")

    day_before = times.timestamp_literal(datetime(2024, 3, 9, 2, 30))
    assert evaluate_in_gap(times.iso_timestamp) == [
        ts.isoformat() for ts in dst_gap_times
    ]
    assert evaluate_in_gap(times.hour_start) == [datetime(2024, 3, 10, 2)] * 2
    assert evaluate_in_gap(times.week_start) == [date(2024, 3, 4)] * 2
    assert evaluate_in_gap(lambda ts: times.seconds_between(day_before, ts)) == [
        86400.0,
        86400.12,
    ]


def test_seconds_are_formatted_as_plain_decimals(spark):
    expected = [
        "86400.0",
        "-0.25",
        "0.0",
        "0.000001",
        "261619200.25",
        "-1442447963.000001",
        "100.0",
    ]
    seconds = [*map(float, expected), None]
    assert evaluate(spark, times.plain_seconds, seconds, "double") == [*expected, None]


def test_extracts_rack_from_hostname(spark):
    hosts = ["h07-12.p3.cloud.example", "node-H07-12", "plain"]
    racks = evaluate(spark, lambda host: extract_rack(host, RACK_PATTERN), hosts)
    assert racks == ["h07", "H07", "UNKNOWN"]
    assert (
        evaluate(spark, lambda host: extract_rack(host, ""), hosts) == ["UNKNOWN"] * 3
    )


def test_whitespace_counts_as_non_empty(spark):
    actual = evaluate(
        spark, lambda col: first_non_empty(col, F.lit("x")), [" ", "", None]
    )
    assert actual == [" ", "x", "x"]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(CHARACTERS, max_size=8), min_size=60, max_size=60))
def test_string_quoting_matches_python(spark, generated):
    texts = [*TEXTS, "\ufeff", "\\x41", *generated]

    def quote_and_parse(col):
        python_repr = literals.python_string(col)
        return F.array(
            literals.json_string(col),
            python_repr,
            literals.parse_python_literal(python_repr),
        )

    assert evaluate(spark, quote_and_parse, texts) == [
        [json.dumps(t), repr(t), t] for t in texts
    ]


def test_parses_sql_literals(spark):
    cases = {
        "NULL": None,
        "'NULL'": "NULL",
        "-3": "-3",
        "''": "",
        r"'\\n\n\'\"\r'": "\\n\n'\"\r",
    }
    assert evaluate(spark, literals.sql_value, cases) == list(cases.values())
