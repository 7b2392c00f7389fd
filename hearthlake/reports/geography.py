"""Flattened views of the geography hierarchy for analytical joins, and reports on its defects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.operators.changes import apply_changes
from hearthlake.operators.hierarchy import (
    PathAggregate,
    traverse_ancestors,
    find_cycles,
    root_value,
    collect_path,
)
from hearthlake.operators.places import compare_geographies, resolve_countries
from hearthlake.scratch import store
from hearthlake.sources import tables


def geography_countries(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Resolve each place's country and ``status`` (ok, orphan or cycle). If ``strict``, fail on orphans and cycles."""
    return resolve_countries(tables.geography(spark, folder), strict)


def geography_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the hierarchy to one row per rooted place, for labels and drill-downs.

    ``depth`` is the distance to ``root_id``, ``path`` concatenates the names from the root down, and ``n_descendants``
    counts the place's descendants.
    """
    name_path = PathAggregate("coalesce(name, '')", "{upper} || ' > ' || {lower}")
    places = traverse_ancestors(
        tables.geography(spark, folder), ids=collect_path("geographyid"), path=name_path
    ).rooted
    subtree_sizes = (
        places.selectExpr("explode(ids) AS geographyid").groupBy("geographyid").count()
    )
    return places.join(subtree_sizes, "geographyid").selectExpr(
        "geographyid",
        "ids[0] AS root_id",
        "int(depth) AS depth",
        "path",
        "count - 1 AS n_descendants",
    )


def geography_ancestor_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Build a closure table with one row per rooted place and ancestor, including the place itself."""
    places = traverse_ancestors(
        tables.geography(spark, folder),
        path=collect_path("struct(geographyid AS id, kind)"),
    ).rooted
    return places.selectExpr(
        "geographyid", "depth", "posexplode(path) AS (level, ancestor)"
    ).selectExpr(
        "geographyid",
        "ancestor.id AS ancestor_id",
        "int(depth - level) AS distance",
        "ancestor.kind AS ancestor_kind",
    )


def geography_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Report each hierarchy defect, counting the places directly involved and all those it disconnects from a root.

    ``defect_id`` is the missing parent id, the id of the place with a null parent, or the smallest id in a cycle.
    """
    places = traverse_ancestors(
        tables.geography(spark, folder),
        keep=["parentid"],
        top_id=root_value("geographyid"),
    ).rows
    orphans = places.filter("status = 'orphan'").selectExpr(
        "if(next_id IS NULL, 'null_parent', 'missing_parent') AS defect",
        "coalesce(next_id, top_id) AS defect_id",
        "top_id AS direct_id",
    )
    cycle_affected = store(
        places.filter("status = 'cycle'").select("geographyid", "parentid")
    )
    cycles = find_cycles(cycle_affected).selectExpr(
        "'cycle' AS defect", "loop_id AS defect_id", "on_loop AS direct_id"
    )
    return (
        orphans.unionByName(cycles)
        .groupBy("defect", "defect_id")
        .agg(
            F.count_distinct("direct_id").alias("n_direct"),
            F.count("*").alias("n_affected"),
        )
    )


def geography_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the change feed's impact on each place before merging the feed and correcting the lake."""
    current = tables.geography(spark, folder)
    return compare_geographies(
        current,
        store(apply_changes(current, tables.geography_changes(spark, folder))).rows,
    )
