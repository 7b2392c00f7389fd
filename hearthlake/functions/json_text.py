"""Strict parsing of JSON objects with Spark's built-in parser.

``from_json`` alone is too permissive: it ignores trailing text and parses ``5`` and ``"5"`` into the same string.
Prefixing every JSON string, including keys, with a marker solves both problems::

    {"a": 5, "b": "5"}   is parsed as   {"elements": [{"sa": 5, "sb": "s5"}, {"closed": 1}]}

A value's type can then be inferred from its text. The trailing sentinel element has an unmarked key that no input
line can forge, which proves that nothing followed the object.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_MARKER = "s"
CORRUPT_RECORD_COLUMN = "_corrupt"

# By default the parser rejects valid JSON with very long numbers or strings, or deep nesting.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxNumLen", "maxStringLen", "maxNestingDepth"), str(2**31 - 1)
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
_STRING_AFTER_QUOTE = r'"([^"\\]*(?:\\.[^"\\]*)*+")'
_TOKEN = _STRING_AFTER_QUOTE + r'|[^"\[\]{}]++|.'
# The parser can skip a value of any depth, but cannot return one nested 1,000 levels deep as a string.
_MAX_SAFE_DEPTH = 900


def parse_strict_json(text: Column, schema_ddl: str) -> Column:
    """Parse standard JSON only with ``from_json``. The extra ``CORRUPT_RECORD_COLUMN`` field is set on any error."""
    return F.from_json(
        text,
        f"{schema_ddl}, {CORRUPT_RECORD_COLUMN} string",
        _STRICT_JSON_OPTIONS | UNLIMITED_JSON_OPTIONS,
    )


def parse_marked_fields(line: Column, keys: Iterable[str]) -> Column:
    """Return a struct of each key's last value as marked text, or null unless the line is exactly one object."""
    fields_ddl = "".join(f"`{STRING_MARKER}{key}`: string, " for key in keys)
    return _parse_single_object(
        _limit_nesting_depth(line), f"struct<{fields_ddl}closed: string>"
    )


def parse_marked_entries(line: Column) -> Column:
    """Return a map of marked top-level entries, duplicate keys included; null unless the line is exactly one object."""
    return _parse_single_object(_limit_nesting_depth(line), "map<string, string>")


def strip_marker(text: Column) -> Column:
    """Remove the marker prefix from a key or string value."""
    return F.substr(text, F.lit(len(STRING_MARKER) + 1))


def json_type(text: Column) -> Column:
    """Return the JSON type name of a marked value. A number is an integer if it has no fraction or exponent."""
    return (
        F.when(text.isNull(), "null")
        .when(text.startswith(STRING_MARKER), "string")
        .when(text.isin("true", "false"), "boolean")
        .when(text.startswith("["), "array")
        .when(text.startswith("{"), "object")
        .when(text.rlike(r"\A-?[0-9]++\z"), "integer")
        .otherwise("float")
    )


def typed_value_sql(expr: str, data_type: str) -> str:
    """Build SQL that converts a marked value to ``data_type``, yielding null if its JSON type does not match."""
    if data_type == "string":
        return f"if(startswith({expr}, '{STRING_MARKER}'), substr({expr}, {len(STRING_MARKER) + 1}), NULL)"
    if data_type == "boolean":
        return f"CASE {expr} WHEN 'true' THEN true WHEN 'false' THEN false END"
    if data_type.startswith("array"):
        return f"from_json({expr}, '{data_type}')"
    return f"try_cast({expr} AS {data_type})"


def _limit_nesting_depth(line: Column) -> Column:
    """Empty the third-level arrays and objects of a line that may exceed the safe nesting depth.

    Such a line becomes null unless it is exactly one object. All other lines are returned unchanged.
    """

    def consume_token(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        text = F.when(F.least(depth, acc["depth"]) > 2, acc["text"]).otherwise(
            F.concat(acc["text"], token)
        )
        return F.struct(depth.alias("depth"), text.alias("text"))

    pruned = F.aggregate(
        F.regexp_extract_all(line, F.lit(_TOKEN), 0),
        F.expr("struct(0 AS depth, '' AS text)"),
        consume_token,
    )
    may_exceed_depth = (F.octet_length(line) > 2 * _MAX_SAFE_DEPTH) & (
        F.regexp_count(line, F.lit(r"[\[{]")) > _MAX_SAFE_DEPTH
    )
    is_object = _parse_single_object(line, "struct<closed: string>").isNotNull()
    return F.when(may_exceed_depth, F.when(is_object, pruned["text"])).otherwise(line)


def _parse_single_object(line: Column, object_type: str) -> Column:
    def extract_valid_object(parsed: Column) -> Column:
        sentinel = F.get(parsed["elements"], 1)["closed"]
        return F.when(
            parsed[CORRUPT_RECORD_COLUMN].isNull() & sentinel.isNotNull(),
            F.get(parsed["elements"], 0),
        )

    marked = F.regexp_replace(line, _STRING_AFTER_QUOTE, f'"{STRING_MARKER}$1')
    wrapped = F.concat(F.lit('{"elements":['), marked, F.lit(',{"closed":1}]}'))
    # Bind the parse result to a lambda variable so that it is evaluated once despite being referenced three times.
    return F.transform(
        F.array(parse_strict_json(wrapped, f"elements array<{object_type}>")),
        extract_valid_object,
    )[0]
