"""Views of the search log after each load stage, plus geography enrichments that the lake does not store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.functions.ids import distinct_ids, format_id_list
from hearthlake.functions.times import search_time
from hearthlake.operators.changes import build_place_history
from hearthlake.operators.cleaning import (
    clean_searches,
    distinct_searches,
    filter_private,
    private_records,
)
from hearthlake.operators.enrichment import add_place, enrich, explode_areas
from hearthlake.operators.filling import fill_bounds
from hearthlake.operators.hierarchy import traverse_ancestors, collect_path
from hearthlake.operators.joins import join_lookup, apply_join_hint
from hearthlake.operators.places import nearest_ancestor_value, resolve_hierarchy
from hearthlake.operators.timeline import add_place_as_of
from hearthlake.schema import BOUNDS
from hearthlake.scratch import MaterializedTable, store
from hearthlake.sources import tables


def lists_as_text(df: DataFrame) -> DataFrame:
    """Format the area and broker id arrays as strings."""
    return df.withColumns(
        {
            name: format_id_list(name)
            for name in ("areaids", "brokerids")
            if name in df.columns
        }
    )


def deduplicate_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct search with its log row count, including broker and empty searches."""
    return lists_as_text(
        distinct_searches(
            tables.search_log(spark, folder), F.count("*").alias("n_copies")
        )
    )


def filter_private_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out empty and broker searches, keeping duplicates for traffic volume analysis."""
    return lists_as_text(filter_private(tables.search_log(spark, folder)))


def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate, empty and broker searches from the log. Bounds are not filled."""
    return lists_as_text(clean_searches(tables.search_log(spark, folder)))


def fill_search_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bounds of every log row, with missing price and living-area bounds filled."""
    return fill_bounds(tables.search_log(spark, folder)).selectExpr(
        "record_id", "listingtype", *BOUNDS
    )


def enrich_country(
    spark: SparkSession, folder: str, keep_empty: bool = False
) -> DataFrame:
    """Return one row per clean search and area, with bounds filled and the area's country added."""
    filled_searches = fill_bounds(clean_searches(tables.search_log(spark, folder)))
    return enrich(
        filled_searches, resolve_hierarchy(tables.geography(spark, folder)), keep_empty
    )


def enrich_keeping_all_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``enrich_country``, also keeping one row for each search with no areas."""
    return enrich_country(spark, folder, keep_empty=True)


def enrich_all_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per clean search and area, with the area's name, municipality, region and country."""
    levels = ("municipality", "region")
    level_aggs = {
        level: nearest_ancestor_value(level, "struct(geographyid AS id, name)")
        for level in levels
    }
    places = resolve_hierarchy(tables.geography(spark, folder), "name", **level_aggs)
    level_columns = [
        f"if(status = 'ok', {level}.{field}, NULL) AS {alias}"
        for level in levels
        for field, alias in (("id", f"{level}_id"), ("name", level))
    ]
    searches = clean_searches(tables.search_log(spark, folder)).select(
        "date", "listingtype", "category", "areaids"
    )
    return add_place(
        explode_areas(searches), places, "name AS area_name", *level_columns, "country"
    )


def enrich_as_of_search_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per dated clean search and area, with the area's name and country as of the search time."""
    place_history = build_place_history(
        tables.geography(spark, folder), tables.geography_changes(spark, folder)
    )
    searches = (
        clean_searches(tables.search_log(spark, folder))
        .select("date", "listingtype", "areaids", search_time().alias("searched_at"))
        .filter("searched_at IS NOT NULL")
    )
    return add_place_as_of(explode_areas(searches), "searched_at", place_history).drop(
        "searched_at"
    )


def search_covering_area(spark: SparkSession, folder: str) -> DataFrame:
    """Measure search breadth by finding the lowest common ancestor of each private record's rooted areas.

    The ancestor is null if the areas have different roots. The common prefix of a set of paths equals that of its
    lexicographic minimum and maximum, so two paths per record suffice. Paths are numbered in sort order, and records
    carry only those positions.
    """
    places = traverse_ancestors(
        tables.geography(spark, folder), keep=["kind"], path=collect_path("geographyid")
    )
    sorted_paths = places.rooted.select("geographyid", "path").orderBy("path")
    paths = store(sorted_paths.withColumn("position", F.monotonically_increasing_id()))
    positions = store(paths.rows.selectExpr("geographyid AS areaid", "position"))
    mentions = explode_areas(
        private_records(
            tables.search_log(spark, folder), distinct_ids("areaids").alias("areaids")
        )
    )
    # Repartition first: the join spreads a record's areas across partitions, so partial aggregation would waste memory.
    position_ranges = store(
        join_lookup(mentions, apply_join_hint(positions), ["areaid"])
        .repartition("record_id")
        .groupBy("record_id")
        .agg(
            F.expr("int(count(*)) AS n_areas"),
            F.expr("min(position) AS low"),
            F.expr("max(position) AS high"),
        )
    ).rows
    kinds = places.lookup.selectExpr(
        "geographyid AS covering_id", "kind AS covering_kind"
    )
    ancestors = store(
        join_lookup(
            _find_lowest_common_ancestors(
                position_ranges.select("low", "high").distinct(), paths
            ),
            kinds,
            ["covering_id"],
        )
    )
    return join_lookup(
        position_ranges, apply_join_hint(ancestors), ["low", "high"], "left"
    ).drop("low", "high")


def _find_lowest_common_ancestors(
    pairs: DataFrame, paths: MaterializedTable
) -> DataFrame:
    """Return the lowest common ancestor's id and depth for each (``low``, ``high``) pair whose paths share a root."""
    for bound in ("low", "high"):
        pairs = join_lookup(
            pairs,
            apply_join_hint(paths).selectExpr(
                f"position AS {bound}", f"path AS {bound}_path"
            ),
            [bound],
        )
    return (
        pairs.filter("low_path[0] = high_path[0]")
        .withColumn(
            "covering_depth",
            F.expr("array_size(array_intersect(low_path, high_path)) - 1"),
        )
        .selectExpr(
            "low",
            "high",
            "get(low_path, covering_depth) AS covering_id",
            "covering_depth",
        )
    )
