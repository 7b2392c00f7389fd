"""Incrementally maintain the place-to-country lookup from a stream of geography changes.

Each lookup row also stores the place's ancestors, so a micro-batch finds all descendants of the changed places in one
scan. It resolves only the affected places, starting from their unaffected parents' stored rows, and upserts the diff.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthlake.files import Location
from hearthlake.operators.hierarchy import (
    GEOGRAPHY,
    PathAggregate,
    traverse_ancestors,
    root_value,
)
from hearthlake.operators.joins import join_lookup, apply_join_hint
from hearthlake.operators.places import COUNTRY
from hearthlake.plans.geography import StoredGeography
from hearthlake.scratch import MaterializedTable, store
from hearthlake.sinks.keyed_table import DELETED, KeyedTable
from hearthlake.streaming.runner import start

# Only the nearest ancestors are stored. A place at this limit, such as one in a cycle, is re-resolved in every batch.
MAX_STORED_ANCESTORS = 16

_COLUMNS = ("geographyid", "parentid", "country", "status", "ancestors")
_SCHEMA = "geographyid bigint, parentid bigint, country string, status string, ancestors array<bigint>"
_LINKS_TO_RESOLVED = replace(GEOGRAPHY, ends="known_status")
_ANCESTORS = PathAggregate(
    "known_ancestors", f"slice(concat({{lower}}, {{upper}}), 1, {MAX_STORED_ANCESTORS})"
)


class CountryLookup:
    """Lookup table of each place's parent, country and hierarchy traversal status."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, _SCHEMA, ["geographyid"])

    def read(self) -> DataFrame:
        return self.table.read().drop("ancestors")

    def rebuild(self, geography_df: DataFrame, version: int) -> None:
        """Rebuild the lookup from the full hierarchy."""
        self.table.replace(_resolve(_init_lookup_columns(geography_df)), version)

    def update(self, changed: MaterializedTable, version: int) -> None:
        """Incrementally update the lookup from the latest state of the changed places."""
        lookup_df = self.table.read()
        changed_ids_df = apply_join_hint(changed).select("geographyid")
        ancestors_df = lookup_df.selectExpr(
            "geographyid AS place", "explode(ancestors) AS geographyid"
        )
        descendants_df = join_lookup(
            ancestors_df, changed_ids_df, ["geographyid"], "semi"
        ).select("place")
        at_depth_limit_df = lookup_df.filter(
            f"size(ancestors) = {MAX_STORED_ANCESTORS}"
        ).select("geographyid")
        affected_ids = store(
            changed.rows.select("geographyid")
            .union(descendants_df)
            .union(at_depth_limit_df)
            .distinct()
        )
        before_df = store(
            join_lookup(
                lookup_df, apply_join_hint(affected_ids), ["geographyid"], "semi"
            )
        ).rows

        # Descendants are never roots, so their names are not needed to resolve the country.
        unchanged_df = join_lookup(
            before_df, changed_ids_df, ["geographyid"], "anti"
        ).withColumn("name", F.lit(None))
        nodes_df = _init_lookup_columns(changed.rows.filter("NOT is_deleted")).union(
            _init_lookup_columns(unchanged_df)
        )
        parent_ids = store(
            nodes_df.selectExpr("parentid AS geographyid").subtract(affected_ids.rows)
        )
        resolved_parents_df = join_lookup(
            lookup_df, apply_join_hint(parent_ids), ["geographyid"], "semi"
        )
        after_df = join_lookup(
            _resolve(store(nodes_df.union(resolved_parents_df)).rows),
            apply_join_hint(affected_ids),
            ["geographyid"],
            "semi",
        )
        deleted_df = changed.rows.filter("is_deleted").selectExpr(
            "geographyid", f"true AS {DELETED}"
        )
        self.table.upsert(
            after_df.subtract(before_df).unionByName(
                deleted_df, allowMissingColumns=True
            ),
            version,
        )


class LiveCountries:
    """A ``geography`` table and its ``countries`` lookup, stored under one folder with matching versions."""

    def __init__(self, spark: SparkSession, folder: str):
        self._root = Location(spark, folder)
        self.geography = StoredGeography(spark, (self._root / "geography").path)
        self.countries = CountryLookup(spark, (self._root / "countries").path)

    def follow(
        self, initial_df: DataFrame, changes_df: DataFrame, trigger: dict | None = None
    ) -> StreamingQuery:
        """Seed the geography from ``initial_df``, then merge each micro-batch of changes and update the lookup."""
        self.geography.start_from(initial_df)
        self.refresh()
        return start(changes_df, self._root, self._absorb, trigger=trigger)

    def refresh(self) -> None:
        """Rebuild the lookup if it is stale: on first start, or after an interruption between the two table writes."""
        if self.countries.table.version() != (
            version := self.geography.states.version()
        ):
            self.countries.rebuild(self.geography.read(), version)

    def _absorb(self, changes_df: DataFrame, _batch_id: int) -> None:
        changed = self.geography.merge(changes_df)
        if changed.n_rows:
            self.countries.update(changed, self.geography.states.version())


def _init_lookup_columns(places_df: DataFrame) -> DataFrame:
    """Initialize the lookup columns from each place's own row, before traversal."""
    return places_df.selectExpr(
        "geographyid",
        "parentid",
        f"{COUNTRY.start} AS known_country",
        f"{GEOGRAPHY.ends} AS known_status",
        "array_compact(array(nullif(parentid, 0))) AS known_ancestors",
    )


def _resolve(nodes_df: DataFrame) -> DataFrame:
    aggregates = {"country": root_value("known_country"), "ancestors": _ANCESTORS}
    return traverse_ancestors(
        nodes_df, _LINKS_TO_RESOLVED, ["parentid"], MAX_STORED_ANCESTORS, **aggregates
    ).rows.select(*_COLUMNS)
