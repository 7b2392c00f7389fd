"""Jobs that maintain the geography table: importing a text export, merging the change feed and writing its history.

Jobs that take a table folder write to ``output``, or to a scratch folder if only the returned DataFrame is needed.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.functions.ids import parse_id
from hearthlake.operators import changes
from hearthlake.operators.hierarchy import GEOGRAPHY, traverse_ancestors
from hearthlake.operators.joins import join_lookup, apply_join_hint
from hearthlake.operators.places import COUNTRY, require_rooted
from hearthlake.scratch import MaterializedTable, output_folder, store
from hearthlake.sinks.dataset import Dataset
from hearthlake.sinks.keyed_table import KeyedTable
from hearthlake.sources import tables

_EXPORT_SCHEMA = "raw_geographyid string, raw_parentid string, name string, geographyid bigint, parentid bigint, status string"
_HISTORY_SCHEMA = (
    "geographyid bigint, valid_from timestamp, valid_to timestamp, parentid bigint, name string, kind string, "
    "is_current boolean"
)
_LINKS_TO_CONFLICT = replace(
    GEOGRAPHY, ends=f"if(in_conflict, 'duplicate', {GEOGRAPHY.ends})"
)


class StoredGeography:
    """A persisted geography table. Merges are idempotent and accept out-of-order changes."""

    def __init__(self, spark: SparkSession, folder: str):
        self.states = KeyedTable(spark, folder, changes.STATE_SCHEMA, ["geographyid"])

    def start_from(self, geography: DataFrame) -> None:
        """Write the initial snapshot unless the table already exists."""
        if self.states.version() is None:
            self.states.replace(changes.geography_to_states(geography))

    def merge(self, change_feed: DataFrame) -> MaterializedTable:
        """Upsert the changes that are newer than each place's stored state, and return the upserted states."""
        incoming = store(
            changes.get_latest_states(changes.changes_to_states(change_feed))
        )
        existing = join_lookup(
            self.states.read(),
            apply_join_hint(incoming).select("geographyid"),
            ["geographyid"],
            "semi",
        )
        joined = incoming.rows.join(
            existing.selectExpr("geographyid", "struct(changed_at, change_id) AS held"),
            "geographyid",
            "left",
        )
        updates = store(
            joined.filter("held IS NULL OR struct(changed_at, change_id) > held").drop(
                "held"
            )
        )
        if updates.n_rows:
            self.states.upsert(updates.rows)
        return updates

    def read(self) -> DataFrame:
        """Return the active places, each with its ``last_change_id``."""
        return changes.get_active_places(self.states.read())


def coerce_ids(export: DataFrame) -> DataFrame:
    """Parse an export's string ids to numbers, keeping the raw ids, and add a ``status``: ok, bad_id or bad_parent."""
    status = """CASE WHEN geographyid IS NULL THEN 'bad_id'
                     WHEN parentid IS NULL AND raw_parentid IS NOT NULL THEN 'bad_parent'
                     ELSE 'ok' END"""
    return (
        export.selectExpr(
            "geographyid AS raw_geographyid", "parentid AS raw_parentid", "name"
        )
        .withColumns(
            {
                "geographyid": parse_id("raw_geographyid"),
                "parentid": parse_id("raw_parentid"),
            }
        )
        .withColumn("status", F.expr(status))
    )


def coerce_geography_ids(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write valid export rows to ``typed/`` and invalid rows to ``quarantine/``, and return the union of both."""
    output_dir = output_folder(spark, output, "export")
    typed, quarantine = (
        Dataset(output_dir / name, _EXPORT_SCHEMA) for name in ("typed", "quarantine")
    )
    coerced = coerce_ids(tables.read_table(spark, folder, "geography_dump"))
    typed.write(coerced.filter("status = 'ok'"))
    quarantine.write(coerced.filter("status != 'ok'"))
    return typed.read().union(quarantine.read())


def geography_dump_countries(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Resolve countries for an untrusted text export, returning one row per distinct numeric id.

    Rows without a valid id go to ``quarantine/``. Ids with conflicting rows are written to ``conflicts/``; they and
    their descendants get the status ``'duplicate'``. With ``strict``, any place without a country is an error.
    """
    output_dir = output_folder(spark, output, "export")
    coerced = coerce_ids(tables.read_table(spark, folder, "geography_dump"))
    Dataset(output_dir / "quarantine", _EXPORT_SCHEMA).write(
        coerced.filter("geographyid IS NULL")
    )
    nodes = store(
        coerced.select("geographyid", "parentid", "name")
        .distinct()
        .groupBy("geographyid")
        .agg(
            F.expr("count(*) > 1 AS in_conflict"),
            F.expr("if(count(*) > 1, NULL, min(parentid)) AS parentid"),
            F.expr("min(name) AS name"),
        )
    ).rows.filter("geographyid IS NOT NULL")
    Dataset(output_dir / "conflicts", "geographyid bigint").write(
        nodes.filter("in_conflict").select("geographyid")
    )
    traversal = traverse_ancestors(
        nodes, _LINKS_TO_CONFLICT, keep=["parentid"], country=COUNTRY
    )
    resolved = traversal.rows.select("geographyid", "parentid", "country", "status")
    if strict:
        require_rooted(resolved)
    return resolved


def geography_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the geography table, initializing it if needed, and return the result."""
    table = StoredGeography(spark, output_folder(spark, output, "geography").path)
    table.start_from(tables.geography(spark, folder))
    table.merge(tables.geography_changes(spark, folder))
    return table.read()


def geography_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history to ``history/``: every version of every place, with its validity period."""
    history = Dataset(
        output_folder(spark, output, "geography") / "history", _HISTORY_SCHEMA
    )
    versions = changes.build_place_history(
        tables.geography(spark, folder), tables.geography_changes(spark, folder)
    )
    history.write(versions.withColumn("is_current", F.isnull("valid_to")))
    return history.read()
