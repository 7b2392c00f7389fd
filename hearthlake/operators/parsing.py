"""Convert log lines to JSON and parse the JSON into typed search fields. Malformed lines are flagged, never dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.functions import json_text
from hearthlake.functions.dict_literals import (
    extract_quoted_strings,
    parse_dict_literal,
    plain_dict_to_json,
)
from hearthlake.schema import LOG_KEY_TYPES, LOG_SCHEMA

NOT_AN_OBJECT = "not exactly one JSON object"

# Matches strings that Spark's JSON reader may have coerced from a number, boolean, array or object.
_MAYBE_NOT_A_STRING = r'\A(?:[\[{"]|(?:true|false|[-+.0-9eE]++)\z)'


def convert_literals(lines: DataFrame) -> DataFrame:
    """Add ``json_line`` for each ``line`` that is a single dict literal, and a rejection ``reason`` for the rest."""
    line, plain_json = F.col("line"), F.col("_plain")
    converted = (
        lines.withColumn("_plain", plain_dict_to_json(line))
        .withColumn("_texts", extract_quoted_strings(plain_json))
        .withColumn(
            "_plain",
            F.expr("if(size(array_distinct(_texts)) = size(_texts), _plain, NULL)"),
        )
    )
    parsed = converted.withColumn(
        "_read",
        parse_dict_literal(F.when(plain_json.isNull() & F.is_valid_utf8(line), line)),
    )
    json_line = "coalesce(_plain, _read.json_line)"
    reason = f"if({json_line} IS NULL, coalesce(_read.reason, 'not UTF-8 text'), NULL)"
    return parsed.selectExpr(
        *lines.columns,
        _with_pushdown_barrier(f"{json_line} AS json_line", f"{reason} AS reason"),
    )


def parse_records(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parse the JSON in ``column`` into typed search fields. Invalid records get nulls and an error in ``problem``.

    A valid record is exactly one JSON object whose search fields are absent, null or of their declared type without
    coercion. Most lines need a single typed parse; only ambiguous ones are reparsed strictly.
    """
    line = F.col(column)
    raw_fields = {
        key: f"_texts.{json_text.STRING_MARKER}{key}" for key in LOG_KEY_TYPES
    }
    values = (
        f"{json_text.typed_value_sql(raw_fields[key], dtype)} AS {key}"
        for key, dtype in LOG_KEY_TYPES.items()
    )
    strict_record = f"struct({', '.join(values)}, string(NULL) AS {json_text.CORRUPT_RECORD_COLUMN})"
    type_mismatch_cases = (
        f"WHEN {raw_fields[key]} IS NOT NULL AND _record.{key} IS NULL THEN '{key} is not of type {dtype}'"
        for key, dtype in LOG_KEY_TYPES.items()
    )
    problem = f"CASE WHEN _texts IS NULL THEN '{NOT_AN_OBJECT}' {' '.join(type_mismatch_cases)} END"
    fields = (f"_record.{key} AS {key.lower()}" for key in LOG_KEY_TYPES)
    return (
        lines.withColumn("_typed", json_text.parse_strict_json(line, LOG_SCHEMA))
        .withColumn("_doubtful", _needs_strict_parse(line, F.col("_typed")))
        .withColumn(
            "_texts",
            F.when(
                F.col("_doubtful"), json_text.parse_marked_fields(line, LOG_KEY_TYPES)
            ),
        )
        .withColumn("_record", F.expr(f"if(_doubtful, {strict_record}, _typed)"))
        .withColumn("problem", F.expr(f"if(_doubtful, {problem}, NULL)"))
        .withColumn("_record", F.expr("if(problem IS NULL, _record, NULL)"))
        .selectExpr(*lines.columns, _with_pushdown_barrier(*fields, "problem"))
    )


def parse_raw_records(lines: DataFrame) -> DataFrame:
    """Like ``parse_records``, but for dict literals. Also adds their ``json_line``."""
    parsed = parse_records(convert_literals(lines), "json_line")
    return parsed.withColumn("problem", F.coalesce("reason", "problem")).drop("reason")


def convert_records(lines: DataFrame) -> DataFrame:
    """Like ``convert_literals``, but also reject the lines in which a search field has the wrong type."""
    return parse_raw_records(lines).selectExpr(
        *lines.columns,
        "if(problem IS NULL, json_line, NULL) AS json_line",
        "problem AS reason",
    )


def explode_keys(lines: DataFrame) -> DataFrame:
    """Explode each ``line`` into one row per top-level ``json_key``, with the ``json_type`` of its last value.

    ``opens_object`` is true on one row of every line that is exactly one JSON object. Other lines, empty objects and
    earlier occurrences of a duplicate key produce rows with a null key.
    """
    other_cols = [column for column in lines.columns if column != "line"]
    entries = (
        lines.withColumn("_entries", json_text.parse_marked_entries(F.col("line")))
        .withColumn("_keys", F.map_keys("_entries"))
        .withColumn(
            "_backwards",
            F.expr(
                "if(size(array_distinct(_keys)) < size(_keys), reverse(_keys), NULL)"
            ),
        )
        .select(
            *other_cols,
            "_entries",
            "_backwards",
            F.posexplode_outer("_entries").alias("_position", "_key", "_text"),
        )
    )
    is_last = F.expr(
        "_backwards IS NULL OR _position + array_position(_backwards, _key) = size(_backwards)"
    )
    return entries.select(
        *other_cols,
        F.when(is_last, json_text.strip_marker(F.col("_key"))).alias("json_key"),
        json_text.json_type(F.col("_text")).alias("json_type"),
        F.expr("_entries IS NOT NULL AND coalesce(_position, 0) = 0 AS opens_object"),
    )


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Remove lines that are empty or only spaces."""
    return lines.filter("ltrim(line) != ''")


def _needs_strict_parse(line: Column, parsed: Column) -> Column:
    """Return whether the typed parse may have rejected a valid line or accepted an invalid one.

    It wrongly rejects a bad value that a duplicate key overrides, and wrongly accepts trailing text after the closing
    brace and non-string values in a string field.
    """
    # Slicing by bytes is much faster than slicing by characters.
    line_prefix = F.substring(line.cast("binary"), 1, F.octet_length(line) - 1).cast(
        "string"
    )
    needs_reparse = (
        parsed.isNull()
        | parsed[json_text.CORRUPT_RECORD_COLUMN].isNotNull()
        | line_prefix.contains("}")
    )
    for key, dtype in LOG_KEY_TYPES.items():
        if dtype == "string":
            needs_reparse |= parsed[key].rlike(_MAYBE_NOT_A_STRING)
    return needs_reparse


def _with_pushdown_barrier(*columns: str) -> str:
    """Wrap columns in a generator expression to block Catalyst's predicate pushdown on them.

    A filter pushed through plain projections would duplicate the parse for every field that it references.
    """
    return f"inline(array(struct({', '.join(columns)})))"
