"""Column expressions for numeric id strings and id arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE_NUMBER = r"\A *+([+-]?[0-9]++)(?:\.0*+)? *+\z"


def parse_id(text: Column | str) -> Column:
    """Parse strings such as ``' 12'``, ``'+012'`` or ``'12.0'`` as an exact bigint, or return null if invalid.

    The value is never cast to a float, so ids above 2^53 do not lose precision.
    """
    return F.regexp_extract(text, _WHOLE_NUMBER, 1).try_cast("bigint")


def list_length(ids_col: str) -> Column:
    """Return the array length, or 0 for a null array. Unlike ``size``, the result does not depend on ANSI mode."""
    return F.expr(f"coalesce(array_size({ids_col}), 0)")


def distinct_ids(ids_col: str) -> Column:
    """Remove nulls and duplicates from the array."""
    return F.expr(f"array_except({ids_col}, array(NULL))")


def format_id_list(ids_col: str) -> Column:
    """Format the array as a string like ``[1,null,2]`` for tools without array support. A null array stays null."""
    return F.expr(
        f"'[' || array_join(cast({ids_col} AS array<string>), ',', 'null') || ']'"
    )
