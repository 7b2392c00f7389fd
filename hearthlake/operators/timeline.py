"""Point-in-time lookup of a place's name and country, with every ancestor resolved as of the same timestamp.

The hierarchy is resolved once into validity periods, which are then joined to the rows. A *hot* place (one with very
many versions) would multiply the periods of all its descendants, so the traversal stops there. Only the rows that
reach a hot place look up its version and continue from its parent.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlake.operators.hierarchy import (
    GEOGRAPHY,
    HierarchySpec,
    traverse_ancestors,
    root_value,
)
from hearthlake.operators.joins import join_lookup, apply_join_hint
from hearthlake.operators.ordered import add_previous_non_null
from hearthlake.operators.places import COUNTRY
from hearthlake.scratch import store

HOT_PLACE_VERSION_THRESHOLD = 16

_EVER_SINCE, _FOR_EVER = -(2**63), 2**63 - 1
_LINKS_TO_HOT_PLACE = HierarchySpec(
    "geographyid", "parentid", f"if(is_busy, 'busy', {GEOGRAPHY.ends})", timed=True
)


def add_place_as_of(
    df: DataFrame, timestamp_col: str, versions: DataFrame
) -> DataFrame:
    """Add the ``area_name`` and ``country`` of ``areaid`` as of the time in ``timestamp_col``.

    ``versions`` is the result of ``changes.build_place_history``.
    """
    periods = versions.selectExpr(
        "geographyid",
        f"coalesce(unix_micros(valid_from), {_EVER_SINCE}L) AS valid_from",
        f"coalesce(unix_micros(valid_to), {_FOR_EVER}L) AS valid_to",
        "parentid",
        "name",
    )
    hot_places = store(
        versions.groupBy("geographyid")
        .count()
        .filter(f"count > {HOT_PLACE_VERSION_THRESHOLD}")
        .drop("count")
    )
    terminal_nodes = hot_places.rows.selectExpr(
        "geographyid",
        f"{_EVER_SINCE}L AS valid_from",
        f"{_FOR_EVER}L AS valid_to",
        "true AS is_busy",
    )
    regular_periods = join_lookup(
        periods, apply_join_hint(hot_places), ["geographyid"], "anti"
    )
    nodes = store(regular_periods.unionByName(terminal_nodes, allowMissingColumns=True))
    traversal = traverse_ancestors(
        nodes.rows,
        _LINKS_TO_HOT_PLACE,
        country=COUNTRY,
        waits_at=root_value("if(is_busy, geographyid, NULL)"),
    )
    lookup = store(_join_place_names(traversal.rows, apply_join_hint(nodes)))

    timestamped = df.withColumn("_time", F.unix_micros(timestamp_col))
    enriched = _join_period_as_of(
        timestamped,
        "areaid",
        apply_join_hint(lookup),
        "area_name",
        "country",
        "waits_at",
    )
    if hot_places.n_rows:
        hot_periods = store(
            join_lookup(periods, apply_join_hint(hot_places), ["geographyid"], "semi")
        )
        enriched = _traverse_hot_places(enriched, hot_periods.rows, traversal.lookup)
    return enriched.select(*df.columns, "area_name", "country")


def _join_place_names(paths: DataFrame, periods: DataFrame) -> DataFrame:
    """Combine place names and resolved ancestor paths into one lookup, so that rows need only one join.

    A path has no validity period while an ancestor is missing. The place still has a name then, so those gaps are
    filled with additional periods.
    """
    place_window = Window.partitionBy("geographyid").orderBy("valid_from", "valid_to")
    gaps = paths.select(
        "geographyid",
        F.max("valid_to")
        .over(place_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("_reached"),
        F.lead("valid_from", default=_FOR_EVER).over(place_window).alias("_next"),
        F.when(F.row_number().over(place_window) == 1, F.col("valid_from")).alias(
            "_start"
        ),
    ).selectExpr(
        "geographyid",
        f"""inline(array(({_EVER_SINCE}L AS valid_from, _start AS valid_to),
                         (_reached AS valid_from, _next AS valid_to)))""",
    )
    gap_filled = paths.unionByName(
        gaps.filter("valid_from < valid_to"), allowMissingColumns=True
    )
    names = periods.selectExpr(
        "geographyid", "valid_from AS _from", "valid_to AS _to", "name AS area_name"
    )
    return join_lookup(
        gap_filled,
        names,
        ["geographyid"],
        "inner",
        "_from < valid_to AND valid_from < _to",
    ).selectExpr(
        "geographyid",
        "greatest(valid_from, _from) AS valid_from",
        "least(valid_to, _to) AS valid_to",
        "area_name",
        "country",
        "waits_at",
    )


def _join_period_as_of(
    df: DataFrame, place_id_sql: str, periods: DataFrame, *columns: str
) -> DataFrame:
    """Add ``columns`` from the period valid at each row's timestamp, using ``place_id_sql`` as the join key."""
    keyed = df.withColumn("geographyid", F.expr(place_id_sql))
    lookup = periods.selectExpr("geographyid", "valid_from", "valid_to", *columns)
    joined = join_lookup(
        keyed,
        lookup,
        ["geographyid"],
        "left",
        "valid_from <= _time AND _time < valid_to",
    )
    return joined.drop("geographyid", "valid_from", "valid_to")


def _traverse_hot_places(
    enriched: DataFrame, hot_periods: DataFrame, ancestor_lookup: DataFrame
) -> DataFrame:
    """Advance unresolved rows past one hot place per iteration, until each path terminates or hits a cycle.

    Rows are unioned with the version start events and forward-filled in time order, which avoids a range join.
    """
    version_starts = hot_periods.selectExpr(
        "geographyid AS waits_at",
        "valid_from AS _time",
        "false AS _asks",
        "struct(valid_to, parentid, name) AS _sets",
    )
    frontier = enriched.withColumn("_passed", F.expr("cast(array() AS array<bigint>)"))
    resolved_dfs = []
    while True:
        table = store(frontier, n_waiting=F.count("waits_at"))
        resolved_dfs.append(table.rows.filter("waits_at IS NULL"))
        if not table.measures["n_waiting"]:
            return reduce(DataFrame.unionByName, resolved_dfs)
        unresolved = table.rows.filter("waits_at IS NOT NULL").withColumn(
            "_asks", F.lit(True)
        )
        events = unresolved.unionByName(version_starts, allowMissingColumns=True)
        with_version = (
            add_previous_non_null(
                events,
                ["waits_at"],
                ["_time", "_asks", "areaid"],
                F.col("_sets"),
                "_latest",
            )
            .filter("_asks")
            .withColumn("_place", F.expr("if(_time < _latest.valid_to, _latest, NULL)"))
            .withColumn(
                "area_name", F.expr("if(waits_at = areaid, _place.name, area_name)")
            )
            .withColumn("_passed", F.expr("array_append(_passed, waits_at)"))
            .drop("country", "waits_at")
        )
        frontier = (
            _join_period_as_of(
                with_version,
                "nullif(_place.parentid, 0)",
                ancestor_lookup,
                "country",
                "waits_at",
            )
            .withColumn(
                "country", F.expr("if(_place.parentid = 0, _place.name, country)")
            )
            .withColumn(
                "waits_at",
                F.expr("if(array_contains(_passed, waits_at), NULL, waits_at)"),
            )
            .select(*table.rows.columns)
        )
