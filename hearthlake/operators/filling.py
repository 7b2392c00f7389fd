"""Fill null search bounds with the portal's widest default values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hearthlake.errors import DataError

# Defaults for null bounds: living area in square metres for any listing, prices by listing type.
LIVING_AREA_DEFAULTS = {"livingarealow": 3, "livingareahigh": 99999999}
PRICE_DEFAULTS = {
    "pricelow": {"sale": 998, "rent": 9},
    "pricehigh": {"sale": 99999999, "rent": 999999},
}
FILLED_BOUNDS = (*PRICE_DEFAULTS, *LIVING_AREA_DEFAULTS)


def fill_constant(column: str, value: int) -> Column:
    """Replace nulls in the column with ``value``."""
    return F.coalesce(column, F.lit(value))


def fill_by_category(
    column: str, category_col: str, defaults: Mapping[str, int]
) -> Column:
    """Replace nulls in the column with the category's default. Categories without a default keep their nulls."""
    return F.coalesce(
        column,
        *(
            F.when(F.col(category_col) == name, value)
            for name, value in defaults.items()
        ),
    )


def filled_bounds() -> dict[str, Column]:
    """Return the null-filling expression for each price and living-area bound."""
    prices = {
        bound: fill_by_category(bound, "listingtype", defaults)
        for bound, defaults in PRICE_DEFAULTS.items()
    }
    return prices | {
        bound: fill_constant(bound, value)
        for bound, value in LIVING_AREA_DEFAULTS.items()
    }


def fill_bounds(searches: DataFrame) -> DataFrame:
    """Fill null price and living-area bounds. Non-null values are kept, even if implausible."""
    fill_exprs = filled_bounds()
    non_numeric = [
        bound
        for bound in fill_exprs
        if not isinstance(searches.schema[bound].dataType, NumericType)
    ]
    if non_numeric:
        raise DataError(f"bounds must be numeric columns: {', '.join(non_numeric)}")
    return searches.withColumns(fill_exprs)
