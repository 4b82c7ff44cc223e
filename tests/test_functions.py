"""Unit tests for the column functions, using hand-computed expected values."""

from __future__ import annotations

import json
import random
from datetime import datetime
from functools import partial

from pyspark.sql import functions as F

from tests.frames import assert_evaluates_to, create_df
from vagalake.functions.channels import apply_channel, service_channel, status_class
from vagalake.functions.json_text import (
    SENTINEL_KEY,
    compact_object,
    is_json_object,
    extract_nested_object,
    quote_fractions,
    parse_top_level_values,
    with_parsed_json,
)
from vagalake.functions.labels import month_year_label, percent_label, si_label
from vagalake.functions.tiers import paid_flag, score_band, subscription_tier
from vagalake.functions.times import hour_start, local_time

NAN = float("nan")


def test_subscription_tiers(spark):
    cases = {
        ("Ilimitado", 50.0): "Gratuito",
        ("Basic", 10.0): "Pro Básico",
        ("Básico", 10.0): "Pagantes (antigo)",
        ("PRO+ upgrade", 10.0): "Pro+",
        ("upgrade", 10.0): "Pro",
        ("basic", 0.0): "Gratuito (antigo)",
        ("None", 10.0): "Não Consta",
        (None, 10.0): "Não Consta",
        ("x", None): "Não Consta",
        ("x", NAN): "Não Consta",
        ("x", -1.0): "Não Consta",
    }
    assert_evaluates_to(spark, subscription_tier, cases, "string", "double")
    assert_evaluates_to(
        spark,
        paid_flag,
        {"Pro+": 1, "Gratuito (antigo)": 0, "Não Consta": None, None: None},
    )


def test_score_bands(spark):
    cases = {
        0.75: "Apply Altamente Qualificado",
        0.65: "Apply Minimamente Qualificado",
        0.649: "Apply Não-Qualificado",
        NAN: None,
        None: None,
    }
    assert_evaluates_to(spark, score_band, cases, "double")


def test_apply_channels(spark):
    cases = {
        ("aviso", "manual", "email"): "Aviso de Vagas",
        ("aviso", "manual", "site"): "Aviso de Vagas",
        ("aviso", "manual", None): "Outros",
        ("sugestao-de-vagas", None, "EMAIL"): "Sugestão Delivery",
        ("sugestão-de-vagas", None, "email"): "Outros",
        ("AUTO-APPLY", "super-apply", None): "Auto-Apply",
        (None, "Super-Apply", None): "Super-Apply",
        ("", "super-apply", "site"): "Outros",
    }
    assert_evaluates_to(spark, apply_channel, cases, "string", "string", "string")


def test_job_alert_channel_requires_alert_sending_service(spark):
    cases = {
        ("aviso_de_vagas", True): "Aviso de Vagas",
        ("aviso_de_vagas", False): "Outros",
        (None, False): "Outros",
    }
    assert_evaluates_to(spark, service_channel, cases, "string", "boolean")


def test_status_classes(spark):
    valid = {
        "100": "Information",
        "299": "Success",
        "304": "Redirect",
        "404": "Client Error",
        "599": "Server Error",
    }
    assert_evaluates_to(
        spark,
        status_class,
        valid | dict.fromkeys(["99", "600", "0200", "200\n", "-", "", None]),
    )


def test_si_labels_round_half_to_even(spark):
    cases = {
        0: "0.0",
        12: "12.0",
        1250: "1.2K",
        1350: "1.4K",
        999_960: "1000.0K",
        10**6: "1.0M",
        10**15: "1000.0T",
    }
    assert_evaluates_to(
        spark, si_label, cases | {1_250_000_000_001: "1.3T", None: None}, "bigint"
    )
    assert_evaluates_to(
        spark,
        partial(si_label, decimals=0),
        {12: "12", 1500: "2K", 2500: "2K"},
        "bigint",
    )


def test_percent_labels(spark):
    cases = {
        (1, 2): "50%",
        (1, 1): "100%",
        (0, 5): "0%",
        (1, 3): "33.3%",
        (49, 400): "12.2%",
        (0, 0): None,
    }
    assert_evaluates_to(spark, percent_label, cases, "bigint", "bigint")
    assert_evaluates_to(
        spark,
        partial(percent_label, decimals=0),
        {(1, 8): "12%", (1, 10): "10%"},
        "bigint",
        "bigint",
    )


def test_month_labels(spark):
    assert_evaluates_to(
        spark,
        month_year_label,
        {(2024, 2): "Fev/24", (2005, 12): "Dez/05"},
        "int",
        "int",
    )


def test_converts_iso_timestamps_to_local_time(spark):
    valid = {
        "2024-01-01T01:00:00.123Z": datetime(2023, 12, 31, 22, 0, 0, 123_000),
        "2023-10-01T00:30:00-03:00": datetime(2023, 10, 1, 0, 30),
        "2018-01-15T01:00:00Z": datetime(2018, 1, 14, 23),
    }
    invalid = [
        "2024-01-01T01:00:00",
        "2024-01-01 01:00:00Z",
        "2024-02-30T01:00:00Z",
        "2024",
        "now",
        "",
        None,
    ]
    assert_evaluates_to(
        spark,
        partial(local_time, zone="America/Sao_Paulo"),
        valid | dict.fromkeys(invalid),
    )


def test_hour_start_ignores_session_time_zone_dst_gap(spark):
    assert_evaluates_to(
        spark,
        hour_start,
        {datetime(2023, 10, 1, 0, 30): datetime(2023, 10, 1)},
        "timestamp_ntz",
    )


# Synthetic inputs that are deliberately not valid JSON objects.
MALFORMED_JSON = [
    '{"b":"z"} junk',
    '{"b":"z"}{"b":"y"}',
    '{"b":"z"}}',
    '{"b":"z"},"b":2',
    '{"b":"z"},{"b":"y"}',
    '{"b":"z"}],"x":[1',
    '{"b":"z"}],"_items":[{},{"b":"y"}',
    '{"b":"z"},{"_seal":1}]} junk',
    '{"b":"z"',
    '{"b":"z",}',
    '{"b":"z","a":{"x":tru',
    '{"b":"z","a":{"x":undefined}}',
    '{"b":"z","n":NaN}',
    "{'b':'z'}",
    '[{"b":"z"}]',
    "null",
    "",
]


def test_is_json_object_requires_single_complete_object(spark):
    cases = {"{}": True, ' {"a": [1, {"b": null}]}\n': True, None: None}
    assert_evaluates_to(
        spark, is_json_object, cases | dict.fromkeys(MALFORMED_JSON, False)
    )


def test_parses_valid_objects_regardless_of_keys_and_size(spark):
    values = [
        "1",
        '"x"',
        "null",
        "[{}]",
        '{"_seal":1}',
        "[" * 3000 + "]" * 3000,
        "9" * 2000,
    ]
    entries = [
        f'"{key}":{value}'
        for key in ("_seal", SENTINEL_KEY, "_items", "_suspect", "")
        for value in values
    ]
    texts = [f'{{{entry},"b":"z",{entry}}}' for entry in entries]
    assert_evaluates_to(spark, is_json_object, dict.fromkeys(texts, True))
    parsed_df = with_parsed_json(
        create_df(spark, [(text,) for text in texts], "text string"),
        "body",
        F.col("text"),
        "b string",
    )
    assert {row.body for row in parsed_df.collect()} == {("z",)}


def test_is_json_object_matches_python_parser_on_fuzzed_input(spark):
    def is_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    # Deliberately corrupt a valid object by replacing a random slice with a JSON fragment.
    rng = random.Random(1)
    valid_json = '{"a":[1,{"b":"c\\n"},-2.5e3],"_seal":null,"d":{"e":true}}'
    fragments = ["", *'{}[],:"\\0 ', "]}", "},{", ',{"_seal":1}]}']
    spans = (sorted(rng.choices(range(len(valid_json) + 1), k=2)) for _ in range(3000))
    texts = {
        valid_json[:start] + rng.choice(fragments) + valid_json[stop:]
        for start, stop in spans
    }
    assert_evaluates_to(
        spark, is_json_object, {text: is_object(text) for text in texts}
    )


def test_malformed_json_yields_nulls_but_type_mismatch_preserves_other_fields(spark):
    input_df = create_df(
        spark,
        [(text,) for text in ['{"a":[1],"b":"z"}', *MALFORMED_JSON]],
        "text string",
    )
    parsed_df = with_parsed_json(
        input_df, "body", F.col("text"), "a struct<x string>, b string"
    )
    assert [row.b for row in parsed_df.select("body.b").collect()] == ["z"] + [
        None
    ] * len(MALFORMED_JSON)


def test_fractions_are_quoted_outside_strings_only(spark):
    cases = {
        '{"a":0.50,"b":[-1e-5,7],"c":"x\\":1.5"}': '{"a":"0.50","b":["-1e-5",7],"c":"x\\":1.5"}',
        '{"long":"' + "\\n1.5" * 20_000 + '"}': '{"long":"' + "\\n1.5" * 20_000 + '"}',
    }
    assert_evaluates_to(spark, quote_fractions, cases)


def test_nested_objects_and_their_values_preserve_number_formatting(spark):
    text = '{"q": {"f": {"pay": 12000000.50, "near": {"km": [0.0001, -2E3, 7]}, "note": "1.50"}}, "x": 0.10}'
    parsed_df = with_parsed_json(
        create_df(spark, [(text,)], "text string"),
        "body",
        F.col("text"),
        "q struct<f string>",
    )
    nested_df = parsed_df.select(
        extract_nested_object(F.col("text"), F.col("body"), ["q", "f"]).alias("f")
    )
    assert nested_df.select("f", parse_top_level_values(F.col("f"))).first() == (
        '{"pay":12000000.50,"near":{"km":[0.0001,-2E3,7]},"note":"1.50"}',
        {"pay": "12000000.50", "near": '{"km":[0.0001,-2E3,7]}', "note": "1.50"},
    )


def test_compact_object_unescapes_emoji_and_preserves_other_escapes(spark):
    cases = {
        r'{"a":"\uD83D\uDE42 \"\\uD83D\n"}': r'{"a":"🙂 \"\\uD83D\n"}',
        "{}": "{}",
        "[]": None,
        "x": None,
    }
    assert_evaluates_to(spark, compact_object, cases)


def test_mistyped_array_elements_become_null_without_affecting_others(spark):
    # Synthetic JSON with non-object array elements, tested both complete and truncated.
    text = '{"page":{"hits":[{"id":1},5,"x",[{"id":9}],null,{"id":"2"}]},"b":"z"}'
    input_df = create_df(spark, [(text,), (text[:-1],), ('{"page":7}',)], "text string")
    parsed_df = with_parsed_json(
        input_df,
        "body",
        F.col("text"),
        "page struct<hits array<struct<id string>>>, b string",
    )
    assert parsed_df.select("body.page.hits.id", "body.b").collect() == [
        (["1", None, None, None, None, "2"], "z"),
        (None, None),
        (None, None),
    ]
