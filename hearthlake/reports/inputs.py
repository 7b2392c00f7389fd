"""Input views shared by multiple reports.

``folder`` points to either the portal's source tables or a loaded lake. A lake's searches are already cleaned and have
their countries resolved. The lake does not record who searched, which bounds were left open or the hierarchy levels
between a place and its country, and it stores an empty country name as null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.functions.ids import distinct_ids
from hearthlake.functions.times import search_day
from hearthlake.operators.cleaning import clean_searches, search_id
from hearthlake.operators.enrichment import explode_by_levels, explode_by_country
from hearthlake.operators.filling import FILLED_BOUNDS
from hearthlake.operators.hierarchy import TraversalResult
from hearthlake.operators.places import nearest_ancestor_value, resolve_hierarchy
from hearthlake.scratch import store
from hearthlake.sinks.lake import Lake
from hearthlake.sources import tables


def is_lake(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder is a loaded lake rather than a set of source tables."""
    if tables.has_table(spark, folder, "search_log"):
        return False
    lake = Lake(spark, folder)
    return lake.clean.exists() or lake.enriched.exists()


def read_stored_searches(lake: Lake) -> DataFrame:
    """Read one row per search from the lake, dropping filled bounds and deriving ``search_id`` from row position."""
    lake.require_loaded()
    return (
        lake.clean.read()
        .drop(*FILLED_BOUNDS)
        .withColumn("search_id", F.monotonically_increasing_id())
    )


def read_stored_places(lake: Lake, with_names: bool = False) -> TraversalResult:
    """Read each searched place and its ``country`` from the lake, taking the minimum if it has several."""
    lake.require_loaded()
    areas = (
        lake.enriched.read()
        .groupBy(F.expr("areaid AS geographyid"))
        .agg(F.min("country").alias("country"))
    )
    if with_names and lake.place_names.exists():
        areas = areas.join(lake.place_names.read(), "geographyid", "left")
    elif with_names:
        areas = areas.withColumn("name", F.expr("string(NULL)"))
    return TraversalResult(store(areas.withColumn("status", F.lit("ok"))))


def searches(spark: SparkSession, folder: str, *columns: Column | str) -> DataFrame:
    """Read clean searches, selecting ``search_id``, ``areaids`` and the given columns."""
    if is_lake(spark, folder):
        return read_stored_searches(Lake(spark, folder)).select(
            "search_id", "areaids", *columns
        )
    return clean_searches(tables.search_log(spark, folder), search_id()).select(
        "search_id", "areaids", *columns
    )


def read_places(
    spark: SparkSession, folder: str, with_names: bool = False
) -> TraversalResult:
    """Read each place's ``country`` and, optionally, its ``name``."""
    if is_lake(spark, folder):
        return read_stored_places(Lake(spark, folder), with_names)
    return resolve_hierarchy(tables.geography(spark, folder), *["name"] * with_names)


def read_searches_by_country(
    spark: SparkSession, folder: str, *columns: Column | str
) -> DataFrame:
    """Read the given columns with one row per clean search and known ``country`` among its areas."""
    return explode_by_country(
        searches(spark, folder, *columns), read_places(spark, folder)
    )


def read_searches_by_municipality(
    spark: SparkSession, folder: str, *columns: Column | str
) -> DataFrame:
    """Read the given columns and ``country`` with one row per clean search and ``municipality_id`` it covers."""
    places = resolve_hierarchy(
        tables.geography(spark, folder),
        municipality_id=nearest_ancestor_value("municipality"),
    )
    municipality_expr = "if(status = 'ok', municipality_id, NULL) AS municipality_id"
    enriched = explode_by_levels(
        searches(spark, folder, *columns), places, municipality_expr, "country"
    )
    return enriched.filter("municipality_id IS NOT NULL")


def read_area_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct non-empty set of ``areaids`` with a ``set_id`` and its clean search count ``n_searches``."""
    return (
        searches(spark, folder)
        .groupBy(F.sort_array(distinct_ids("areaids")).alias("areaids"))
        .agg(F.min("search_id").alias("set_id"), F.count("*").alias("n_searches"))
        .filter("array_size(areaids) > 0")
    )


def read_daily_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``n_searches`` per ``country`` and ``search_day``, omitting days with no searches."""
    country_searches = read_searches_by_country(
        spark, folder, search_day().alias("search_day")
    )
    return (
        country_searches.groupBy("country", "search_day")
        .agg(F.count("search_day").alias("n_searches"))
        .filter("n_searches > 0")
    )


def fill_missing_days(
    daily_counts: DataFrame, until: Column | None = None
) -> DataFrame:
    """Zero-fill each country's missing days from the earliest date overall to the latest, or to ``until`` if given."""
    end_date = F.max("search_day") if until is None else F.max(until)
    table = store(
        daily_counts, first=F.unix_date(F.min("search_day")), last=F.unix_date(end_date)
    )
    date_range = F.sequence(
        *(
            F.date_from_unix_date(F.lit(table.measures[bound]))
            for bound in ("first", "last")
        )
    )
    zero_counts = (
        table.rows.select("country")
        .distinct()
        .select("country", F.explode(date_range), F.lit(0))
    )
    return (
        table.rows.union(zero_counts)
        .groupBy("country", "search_day")
        .agg(F.sum("n_searches").alias("n_searches"))
    )
