"""Enrich searches with the geography attributes of their areas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.operators.hierarchy import TraversalResult
from hearthlake.operators.joins import join_lookup, collapse_duplicates_for_join


def explode_areas(searches: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``areaids`` into ``areaid``, keeping duplicate and null elements.

    A search with a null or empty array yields no row, or one with a null ``areaid`` if ``keep_empty`` is set.
    """
    explode = F.explode_outer if keep_empty else F.explode
    return searches.withColumn("areaid", explode("areaids")).drop("areaids")


def add_place(df: DataFrame, places: TraversalResult, *columns: str) -> DataFrame:
    """Left-join the given place columns or SQL expressions on ``areaid``. They are null for an unknown id."""
    return join_lookup(
        df,
        places.lookup.selectExpr("geographyid AS areaid", *columns),
        ["areaid"],
        "left",
    )


def enrich(
    searches: DataFrame, places: TraversalResult, keep_empty: bool = False
) -> DataFrame:
    """Return one row per searched area, with ``areaid`` and ``country`` replacing ``areaids``."""
    return add_place(explode_areas(searches, keep_empty), places, "country")


def explode_by_levels(
    searches: DataFrame, places: TraversalResult, *levels: str
) -> DataFrame:
    """Repeat each row once for every distinct value of ``levels``, such as ``country``, among its areas.

    Areas that are unknown or have no such level yield null. Rows must have an id, since the result is deduplicated.
    """
    return add_place(explode_areas(searches), places, *levels).drop("areaid").distinct()


def explode_by_country(searches: DataFrame, places: TraversalResult) -> DataFrame:
    """Repeat each row once for every known ``country`` among its areas."""
    return explode_by_levels(searches, places, "country").filter("country IS NOT NULL")


def explode_log_by_country(log: DataFrame, places: TraversalResult) -> DataFrame:
    """Return each row of a raw log at least once for every known ``country`` among its areas."""
    return (
        enrich(collapse_duplicates_for_join(places.table, log), places)
        .drop("n_copies", "areaid")
        .filter("country IS NOT NULL")
    )
