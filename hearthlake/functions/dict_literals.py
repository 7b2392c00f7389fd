"""Convert Python dict literals, the portal's search log format, to JSON.

Most lines are plain ``repr`` output that differs from JSON only in its quotes and ``True``/``False``/``None``; these
are rewritten in the JVM. The rest fall back to ``ast.literal_eval``, which does not execute code.
"""

import ast
import json
import re
import sys
import warnings

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Python tokens and their JSON equivalents.
_PYTHON_TO_JSON_TOKENS = {"'": '"', "True": "true", "False": "false", "None": "null"}

# String content unaffected by token replacement: printable ASCII without quotes or True/False/None, and escapes that
# are identical in JSON. Java matches enumerated characters with a lookup table, twice as fast as testing ranges.
_ORDINARY_CHARS = re.escape(
    "".join(char for char in map(chr, range(32, 127)) if char not in "'\"\\TFN")
)
_SPECIAL_CHARS = r"(?!True|False|None)[TFN]|\\[\\nrt]"
_STRING = rf"'[{_ORDINARY_CHARS}]*(?:'|(?:(?:{_SPECIAL_CHARS})[{_ORDINARY_CHARS}]*)++')"
_INTEGER = r"(?:-?[1-9][0-9]{0,18}+|0)(?!\.)"
# Limit the digits so that the number round-trips through a Python float unchanged.
_DECIMAL = r"-?(?:[1-9][0-9]{0,8}+|0)\.(?:[0-9]{0,3}[1-9]|0)"
_SCALAR = rf"None|True|{_STRING}|{_INTEGER}|False|{_DECIMAL}"
_LIST = rf"\[(?:(?:{_SCALAR})(?:, (?:{_SCALAR}))*+)?\]"
_INNER_DICT = rf"\{{{_STRING}: (?:{_SCALAR})(?:, {_STRING}: (?:{_SCALAR}))*+\}}"
_ENTRY = rf"{_STRING}: (?:{_SCALAR}|{_LIST}|{_INNER_DICT})"
_PLAIN_DICT = rf"\A\{{{_ENTRY}(?:, {_ENTRY})*+\}}\z"


def plain_dict_to_json(line: Column) -> Column:
    """Convert a dict in plain ``repr`` form to JSON, preserving duplicate keys. Return null for any other line."""
    json_text = line
    for python_token, json_token in _PYTHON_TO_JSON_TOKENS.items():
        json_text = F.replace(json_text, F.lit(python_token), F.lit(json_token))
    return F.when(line.rlike(_PLAIN_DICT), json_text)


def extract_quoted_strings(json_text: Column) -> Column:
    """Extract a converted dict's keys (with their colons) and strings. If all are distinct, no key is duplicated."""
    return F.regexp_extract_all(json_text, F.lit('"[^"]*":?'), 0)


def parse_dict_literal(line: Column) -> Column:
    """Parse a dict literal in any syntax into a struct holding either its JSON or the failure reason."""

    # Both functions are nested so that they are serialized with the task and executors do not need this package.
    def convert_line(text: str) -> tuple[str | None, str | None]:
        if not text.strip():
            return None, "blank line"
        try:
            value = ast.literal_eval(text)
        except (SyntaxError, MemoryError, RecursionError):
            return None, "not one complete Python expression"
        except (ValueError, TypeError, OverflowError):
            return None, "not a literal"
        if not isinstance(value, dict):
            return None, "not a dict"
        try:
            return json.dumps(value, allow_nan=False), None
        except (ValueError, TypeError):
            return None, "holds a value that JSON cannot express"

    @F.pandas_udf("json_line string, reason string")
    def convert_batch(lines: pd.Series) -> pd.DataFrame:
        sys.set_int_max_str_digits(0)
        non_null_lines = lines.dropna()
        with warnings.catch_warnings(action="ignore"):
            results = [convert_line(text) for text in non_null_lines]
        converted_pdf = pd.DataFrame(
            results,
            index=non_null_lines.index,
            columns=["json_line", "reason"],
            dtype=object,
        )
        return converted_pdf.reindex(lines.index)

    return convert_batch(line)
