"""Tests comparing column expressions with Python's behavior on the same text. All inputs are synthetic."""

import json
import struct
from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import array, col, lit, transform, when

from platewise.functions import (
    csv_text,
    dates,
    emails,
    json_text,
    numbers,
    review_fields,
    text,
)
from platewise.functions.core import fingerprint
from platewise.functions.sketches import distinct_estimate, distinct_sketch
from tests.models import accounts, exports, pages
from tests.support import make_df, collect_rows
from tests.unruly import MALFORMED_JSON, EMAIL_VARIANTS, RATINGS

NODES_SCHEMA = "array<struct<node_text: string, kind: string>>"
TAGS_SCHEMA = "array<struct<span_text: string, em_text: string>>"


@pytest.fixture
def evaluate(spark):
    def run(column_fn, values, value_type="string"):
        df = make_df(
            spark, list(enumerate(values)), f"n int, value {value_type}"
        ).repartition(2)
        results = collect_rows(df.select("n", column_fn(col("value")).alias("result")))
        return [row["result"] for row in sorted(results, key=lambda row: row["n"])]

    return run


def random_texts(tokens, max_tokens, count=3000):
    rng = Random(0)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def test_whitespace_handling_matches_python(evaluate):
    texts = [f"{char}a{char}{char}b{char}" for char in map(chr, range(0x3100))]
    assert evaluate(text.strip, texts) == [value.strip() for value in texts]
    assert evaluate(text.without_white_space, texts) == [
        "".join(value.split()) for value in texts
    ]


def test_parse_float_matches_python(evaluate):
    texts = random_texts([*"0159.._eE+- dx４٥𝟗", "inf", "inity", "NaN", "İnf"], 5) + [
        r for r in RATINGS if r
    ]
    assert list(map(repr, evaluate(numbers.parse_float, texts))) == [
        repr(pages.as_float(value)) for value in texts
    ]


def test_format_float_uses_shortest_representation(evaluate):
    rng = Random(0)
    values = [
        5.0,
        4.5,
        -0.0,
        2e23,
        1e7,
        0.001,
        0.0001,
        5e-324,
        0.1 + 0.2,
        float("inf"),
        float("-inf"),
        float("nan"),
    ]
    values += [round(rng.uniform(-1, 1), rng.randint(1, 14)) * 10 for _ in range(300)]
    assert evaluate(numbers.format_float, values, "double") == list(
        map(pages.as_text, values)
    )
    random_doubles = [
        value
        for (value,) in struct.iter_unpack("d", rng.randbytes(4000))
        if value == value
    ]
    assert (
        list(map(float, evaluate(numbers.format_float, random_doubles, "double")))
        == random_doubles
    )


def test_normalize_email_matches_model_and_is_idempotent(evaluate):
    texts = [
        f"{local_part}@{domain}"
        for local_part, domain in zip(
            random_texts(["a", "B", "Info", ".", "+", "가", " ", "@", "²"], 3),
            random_texts(
                ["a", "Example", ".com", ".Test", ".", "-", "7", "é", "\n"], 4
            )[::-1],
        )
    ] + EMAIL_VARIANTS
    normalized = evaluate(emails.normalize_email, texts)
    assert normalized == list(map(accounts.canonical, texts))
    assert evaluate(emails.normalize_email, normalized) == normalized


def test_json_parsing_is_strict(evaluate):
    tokens = [
        "{",
        "}",
        "[",
        "]",
        ":",
        ",",
        '"a"',
        '"a":',
        '"b":1',
        '"',
        "\\",
        "1",
        "-",
        ".5",
        "null",
        " ",
        '"end"',
    ]
    texts = (
        MALFORMED_JSON
        + random_texts(tokens, 4)
        + ["{" + body + "}" for body in random_texts(tokens, 5)]
    )
    statuses = evaluate(lambda value: json_text.parse_object(value)["status"], texts)
    assert statuses == [accounts.read_json(value)[0] for value in texts]


def test_json_exceeding_parser_limits_is_malformed(evaluate):
    def make_documents(size):
        return [
            f'{{"a":{"[" * size}{"]" * size}}}',
            f'{{"a":{"1" * size}}}',
            f'{{"{"k" * 50 * size}":1}}',
        ]

    statuses = evaluate(
        lambda value: json_text.parse_object(value)["status"],
        make_documents(990) + make_documents(1010),
    )
    assert statuses == ["ok"] * 3 + ["malformed"] * 3


def test_as_string_decodes_json_strings_and_returns_null_otherwise(evaluate):
    def get_member_string(value):
        return json_text.as_string(
            json_text.get_member(json_text.parse_object(value)["members"], "a")["value"]
        )

    long_text = '{"a": "' + '\\"x' * 100_000 + '"}'
    texts = [
        '{"a": ""}',
        '{"a": 1}',
        '{"a": "1", "a": null}',
        '{"a": 1, "a": "s\\n"}',
        '{"b": {"a": "1"}}',
        long_text,
    ]
    assert evaluate(get_member_string, texts) == [
        "",
        None,
        None,
        "s\n",
        None,
        '"x' * 100_000,
    ]


def test_json_member_values_round_trip(evaluate):
    def get_member_json(value):
        return json_text.as_json(
            json_text.get_member(json_text.parse_object(value)["members"], "a")["value"]
        )

    values = [None, 1, True, "", 's"s\n]', ["s", {"s": '"s', "t": None}]]
    assert (
        list(
            map(
                json.loads,
                evaluate(
                    get_member_json, [json.dumps({"a": value}) for value in values]
                ),
            )
        )
        == values
    )


def test_csv_parsing_is_strict(evaluate):
    def parse_records(value):
        return when(
            csv_text.is_well_quoted(value),
            transform(csv_text.split_records(value), csv_text.split_fields),
        )

    texts = random_texts(
        ["a", " ", ",", ",", '"', '""', '"a,\r\n"', "\n", "\r", "\r\n", "\\"], 7
    )
    assert evaluate(parse_records, texts) == list(map(exports.read_csv, texts))


def test_parses_review_dates(evaluate):
    expected = {
        "2024. 9. 5.": date(2024, 9, 5),
        "2024년 9월 5일 목요일": date(2024, 9, 5),
        "2024.02.29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2023.02.29.",
                "2024.1.123",
                "2024.13.01",
                "0000.01.01.",
                " 2024.09.05.",
                "9월 5일",
                "",
                None,
            ]
        ),
    }
    assert evaluate(dates.review_day, list(expected)) == list(expected.values())


def test_parses_relative_and_yearless_dates(evaluate):
    today = lit(date(2025, 1, 2))
    relative = evaluate(
        lambda value: dates.parse_relative_date(value, today),
        ["오늘", "어제", "3일 전", "3주 전"],
    )
    assert relative == [date(2025, 1, 2), date(2025, 1, 1), date(2024, 12, 30), None]
    yearless = evaluate(
        lambda value: dates.parse_yearless_date(value, today),
        ["1월 2일", "1월 3일", "2월 29일", "2월 30일", ""],
    )
    assert yearless == [
        date(2025, 1, 2),
        date(2024, 1, 3),
        date(2024, 2, 29),
        None,
        None,
    ]


def test_extracts_ratings_from_item_text(evaluate):
    candidates = [["별점", "4d", None, " 3.0 ", "5"], [], None]
    assert evaluate(review_fields.first_numeric_text, candidates, "array<string>") == [
        "3.0",
        "",
        "",
    ]
    assert evaluate(
        numbers.extract_number, ["5점 만점에 4.5", "-3", "별점４.５점", "없음"]
    ) == ["5", "3", "４.５", ""]
    assert evaluate(review_fields.parse_score, ["4.5 점", "4점\n", "4점점", ""]) == [
        4.5,
        4.0,
        None,
        None,
    ]


def test_removes_read_more_label_in_one_pass(evaluate):
    assert evaluate(
        review_fields.remove_marker, ["a 더보기 b더보기", "더더보기보기", None]
    ) == ["a  b", "더보기", ""]


def test_extracts_text_from_content_nodes_in_each_mode(evaluate):
    nodes = [
        ("a ", "text"),
        (" x", "hidden"),
        (" b\n", "text"),
        (None, "br"),
        None,
        ("1", "button"),
        (" 2", "button"),
    ]
    assert evaluate(review_fields.raw_content, [nodes, None], NODES_SCHEMA) == [
        "a  x b\n1 2",
        "",
    ]
    assert evaluate(
        review_fields.content_without_button, [nodes, None], NODES_SCHEMA
    ) == ["axb2", ""]
    assert evaluate(review_fields.rendered_text, [nodes, None], NODES_SCHEMA) == [
        "a b\n1 2",
        "",
    ]


def test_uses_last_matching_visit_tag_even_if_empty(evaluate):
    tags = [
        [("예약 후 방문", "예약 후 방문")],
        [("대기 시간 10분", "10분"), ("대기 시간", None)],
        [("대기 예약", " 예약")],
    ]
    columns = evaluate(
        lambda value: array(*review_fields.classify_visit_tags(value).values()),
        tags,
        TAGS_SCHEMA,
    )
    assert columns == [["예약 후 방문", "", ""], ["", "", ""], ["", "예약", ""]]


def test_fingerprint_distinguishes_field_boundaries(evaluate):
    pairs = [["a:", "b"], ["a", ":b"], ["", "a"], ["a", ""], [None, "a"], ["a", None]]
    assert len(
        set(
            evaluate(lambda pair: fingerprint(pair[0], pair[1]), pairs, "array<string>")
        )
    ) == len(pairs)


def test_distinct_estimate_ignores_order_and_duplicates(spark):
    values = spark.range(0, 60_000, 1, 1)
    variants = [
        values,
        values.select(59_999 - col("id")).toDF("id"),
        values.union(values).repartition(7),
    ]
    (estimate,) = {
        df.agg(distinct_estimate(distinct_sketch("id"))).first()[0] for df in variants
    }
    assert estimate == pytest.approx(60_000, rel=0.03)
