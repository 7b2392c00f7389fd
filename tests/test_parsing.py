"""Test dict literal conversion and strict JSON parsing against Python's standard library parsers."""

import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hearthlake.functions.dict_literals import plain_dict_to_json
from hearthlake.operators.parsing import convert_literals, parse_records
from hearthlake.reports.quality import log_schema_drift, raw_log_health
from hearthlake.schema import LOG_KEY_TYPES, SEARCH_FIELDS
from tests.support import brute_force
from tests.support.made_up import EDGE_CASE_JSON, EDGE_CASE_LITERALS, write_tables
from tests.support.plans import final_plan
from tests.support.spark import assert_same_rows, rows_of


def random_lines(serialise, n=4000):
    """Made-up log lines, half of them damaged on purpose by a random edit."""
    rng = random.Random(5)
    tokens = ["True", "None", "true", "'", '"', "\\", ": ", ", ", "': ", *"{}[]é\ta0.-"]

    def make_value(depth):
        scalars = [None, True, False, rng.randrange(-3, 10 ** rng.randrange(21))]
        scalars += [
            round(rng.uniform(-2, 20), depth * 3),
            "".join(rng.choices(tokens, k=rng.randrange(4))),
            "plain",
        ]
        nested = (
            [
                [make_value(depth - 1) for _ in range(rng.randrange(3))],
                make_dict(depth - 1),
            ]
            if depth
            else []
        )
        return rng.choice(scalars + nested)

    def make_dict(depth):
        return {
            key: make_value(depth)
            for key in rng.sample(
                [*LOG_KEY_TYPES, *tokens, *"bcdefg"], rng.randrange(4)
            )
        }

    def corrupt_line(line):
        pos = rng.randrange(len(line) + 1)
        return (
            line[:pos]
            + rng.choice(["", *tokens, line[1:-1] + ", "])
            + line[pos + rng.randrange(2) :]
        )

    lines = [serialise(make_dict(rng.randrange(3))) for _ in range(n)]
    return lines + [corrupt_line(line) for line in lines]


def make_lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


@pytest.mark.parametrize(
    "lines", [EDGE_CASE_LITERALS, random_lines(repr)], ids=["odd", "random"]
)
def test_convert_literals_matches_python_reference(spark, lines):
    converted = convert_literals(make_lines_df(spark, lines)).withColumn(
        "reason", F.isnotnull("reason")
    )
    expected = [
        (line, text, text is None)
        for line in lines
        for text in [brute_force.literal_to_json(line)]
    ]
    assert_same_rows(converted, expected)


def test_most_real_lines_are_converted_without_python_udf(spark, portal_tables):
    lines = spark.read.parquet(f"{portal_tables}/raw_log_lines.parquet")
    assert (
        lines.filter(plain_dict_to_json(F.col("line")).isNotNull()).count()
        > 0.85 * lines.count()
    )


def test_convert_literals_does_not_execute_input(spark, tmp_path):
    marker_file = tmp_path / "witness"
    converted = convert_literals(
        make_lines_df(spark, [f"{{'a': open({str(marker_file)!r}, 'w')}}"])
    )
    assert converted.first().reason == "not a literal"
    assert not marker_file.exists()


def test_convert_literals_rejects_invalid_utf8(spark):
    lines = spark.createDataFrame([(b"{'a': '\xff'}",)], "line binary").selectExpr(
        "string(line) AS line"
    )
    assert rows_of(convert_literals(lines).drop("line")) == [(None, "not UTF-8 text")]


@pytest.mark.parametrize(
    "lines", [EDGE_CASE_JSON, random_lines(json.dumps)], ids=["odd", "random"]
)
def test_parse_records_matches_python_reference(spark, lines):
    parsed = parse_records(make_lines_df(spark, lines)).withColumn(
        "problem", F.isnotnull("problem")
    )
    nulls = dict.fromkeys(SEARCH_FIELDS)
    expected = [
        (line, *(row or nulls).values(), row is None)
        for line in lines
        for row in [brute_force.record(line)]
    ]
    assert_same_rows(parsed, expected)


def test_type_mismatch_message_includes_field_name(spark):
    assert (
        parse_records(make_lines_df(spark, ['{"garage": 1}'])).first().problem
        == "garage is not of type boolean"
    )


def test_filter_does_not_duplicate_json_parsing(spark):
    parsed = parse_records(make_lines_df(spark, ["{}"]))
    filtered = parsed.filter("problem IS NULL AND (garage OR pricelow > 0)")
    assert final_plan(filtered).count("from_json") == final_plan(parsed).count(
        "from_json"
    )


@pytest.mark.parametrize("tables", ["portal_tables", "awkward_tables"])
def test_schema_drift(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    expected = brute_force.schema_drift(brute_force.table(tables_dir, "json_log_lines"))
    assert_same_rows(log_schema_drift(spark, tables_dir), expected)


@pytest.mark.parametrize("tables", ["portal_tables", "awkward_tables"])
def test_raw_log_health(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    line_ids, n_lines = defaultdict(list), Counter()
    for row in brute_force.table(tables_dir, "raw_log_lines"):
        json_line = brute_force.literal_to_json(row["line"])
        kind = (
            "record"
            if brute_force.record(json_line)
            else "misfit" if json_line else "unreadable"
        )
        line_ids[row["source_file"], kind].append(row["line_id"])
        n_lines[row["source_file"]] += 1

    kind = "CASE WHEN outcome = 'record' THEN outcome WHEN outcome LIKE '% type %' THEN 'misfit' ELSE 'unreadable' END"
    grouped = raw_log_health(spark, tables_dir).groupBy("source_file", F.expr(kind))
    expected = [
        (file, kind, len(ids), min(ids), len(ids) / n_lines[file])
        for (file, kind), ids in line_ids.items()
    ]
    assert_same_rows(
        grouped.agg(F.sum("n_lines"), F.min("first_line_id"), F.sum("share")), expected
    )


def test_long_lines_are_not_truncated(spark):
    records = [
        {"category": "xT" * 100_000 + suffix, "areaIDs": list(range(100_000))}
        for suffix in ("", "é")
    ]
    converted = convert_literals(make_lines_df(spark, map(repr, records)))
    parsed = parse_records(converted.selectExpr("json_line || ' ' AS line"))
    assert_same_rows(
        parsed.select("category", "areaids"), [record.values() for record in records]
    )


def test_parser_handles_long_numbers_and_deep_nesting(spark, tmp_path):
    values = {
        "integer": "7" * 2000,
        "float": f"0.{'7' * 2000}",
        "array": "[" * 2000 + "]" * 2000,
    }
    values["object"] = '{"a": ' * 2000 + "1" + "}" * 2000
    lines = [f'{{"priceLow": 1, "x": {value}}}' for value in values.values()]
    assert (
        rows_of(
            parse_records(make_lines_df(spark, lines)).select("pricelow", "problem")
        )
        == [(1, None)] * 4
    )
    rows = [
        {"line_id": line_id, "source_file": "data1", "line": line}
        for line_id, line in enumerate(lines)
    ]
    drift = log_schema_drift(spark, write_tables(tmp_path, json_log_lines=rows))
    assert_same_rows(
        drift.filter("json_key = 'x'").select("json_type"),
        [(json_type,) for json_type in values],
    )
