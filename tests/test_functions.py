"""Tests comparing column expressions with Python reference implementations on edge-case strings."""

import random
from datetime import datetime
from itertools import product

from pyspark.sql import functions as F

from gaugelake.functions.cells import (
    cell_text,
    has_unclosed_quote,
    split_cells,
    write_cell,
)
from gaugelake.functions.items import build_header_items, parse_header_fields
from gaugelake.functions.paths import folder_name
from gaugelake.functions.times import (
    HOUR,
    format_stamp,
    format_time,
    parse_time,
    period_start,
)
from gaugelake.functions.values import to_number
from tests.support import plain
from tests.support.handmade import INVALID_TIMES, EDGE_CASE_VALUES, make_export
from tests.support.rows import make_df, collect_rows


def evaluate(spark, expression, values, data_type="string"):
    df = make_df(spark, list(zip(values)), f"x {data_type}")
    return [value for (value,) in collect_rows(df.select(expression(F.col("x"))))]


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(1, max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def write_and_read(values):
    return F.transform(
        split_cells(F.array_join(F.transform(values, write_cell), ",")), cell_text
    )


def test_cell_splitting_matches_csv_reader_on_all_short_lines(spark):
    lines = generate_all_strings('a,"', 8)
    actual = evaluate(
        spark,
        lambda line: F.array(
            F.size(split_cells(line)), has_unclosed_quote(line).cast("int")
        ),
        lines,
    )
    assert actual == [
        [len(plain.parse_cells(line)), line.count('"') % 2] for line in lines
    ]


def test_cells_of_any_length_round_trip(spark):
    rows = [
        [text, None, text]
        for text in [*generate_all_strings('a,"𠮷 ', 4), '"x",' * 200_000]
    ]
    assert evaluate(spark, write_and_read, rows, "array<string>") == rows


def test_number_parsing_matches_python(spark):
    texts = [
        *generate_all_strings("09.+-eE ", 5),
        *EDGE_CASE_VALUES,
        "9" * 36 + "E+99",
        "0." + "3" * 38,
    ]
    assert evaluate(spark, to_number, texts) == [
        float(text) if plain.is_numeric(text) else None for text in texts
    ]


def test_timestamp_parsing_matches_python(spark):
    years = ["0001", "1582", "1900", "2024", "9999"]
    months = ["0", "2", "03", "10", "13"]
    days = ["0", "10", "29", "31"]
    times_of_day = [
        "0:0:0",
        "02:30:00",
        "23:59:59",
        "24:0:0",
        "1:60:0",
        "1:1:60",
        "001:1:1",
    ]
    texts = [
        "{}/{}/{} {}".format(*parts)
        for parts in product(years, months, days, times_of_day)
    ] + INVALID_TIMES
    assert evaluate(spark, parse_time, texts) == list(map(plain.parse_time, texts))


def test_timestamps_are_formatted_and_truncated_without_time_zone(spark):
    times = [
        datetime(1, 1, 1, 0, 59),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2025, 3, 9, 2, 30, 0, 120_000),
    ]
    texts = [time.isoformat(timespec="microseconds") for time in times]

    def evaluate_on_timestamps(expression):
        return evaluate(
            spark, lambda text: expression(text.cast("timestamp_ntz")), texts
        )

    assert evaluate_on_timestamps(format_stamp) == texts
    assert evaluate_on_timestamps(format_time) == [
        "0001/01/01 00:59:00",
        "1969/12/31 23:59:59",
        "2025/03/09 02:30:00",
    ]
    assert evaluate_on_timestamps(lambda time: period_start(time, HOUR)) == [
        datetime(*time.timetuple()[:4]) for time in times
    ]


def test_header_items_match_python_on_random_headers(spark):
    rng = random.Random(9)
    tokens = [",", ",", ",", "a", "A", "_1", " ", "　", "\x85", "<|>", '"']
    headers = [
        ["".join(rng.choices(tokens, k=rng.randint(0, 14))) for _ in range(3)]
        for _ in range(3000)
    ]
    expected = [
        [
            column[-1]
            for column in plain.Export(
                "", 0, "", None, make_export(header=header)
            ).header
        ]
        for header in headers
    ]
    assert (
        evaluate(
            spark,
            lambda header: build_header_items(parse_header_fields(header)),
            headers,
            "array<string>",
        )
        == expected
    )


def test_folder_name_returns_parent_path(spark):
    assert evaluate(spark, folder_name, ["a.csv", "x/a.csv", "計測/x/a.csv"]) == [
        "",
        "x",
        "計測/x",
    ]
