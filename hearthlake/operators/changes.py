"""Apply the geography change feed (CDC) to get each place's latest state or full version history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.operators.ordered import add_previous_non_null

# A place's row with the change that set it. Deletes leave a tombstone, so that an older change cannot restore the row.
STATE_SCHEMA = (
    "geographyid bigint, changed_at timestamp, change_id bigint, is_deleted boolean, "
    "parentid bigint, name string, kind string"
)
_STATE_COLUMNS = ("changed_at", "change_id", "is_deleted", "parentid", "name", "kind")


def geography_to_states(geography: DataFrame) -> DataFrame:
    """Convert the geography snapshot to initial states that sort before every change."""
    return geography.selectExpr(
        "geographyid",
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS change_id",
        "false AS is_deleted",
        "parentid",
        "name",
        "kind",
    )


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert changes to states: ``'delete'`` becomes a tombstone, and any other type is a full-row upsert."""
    return changes.withColumn("is_deleted", F.expr("change_type = 'delete'")).select(
        "geographyid", *_STATE_COLUMNS
    )


def get_latest_states(states: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest state per place and ``extra_keys``, by ``changed_at`` and then ``change_id``."""
    value_cols = ", ".join(
        column for column in _STATE_COLUMNS if column not in extra_keys
    )
    latest = states.groupBy("geographyid", *extra_keys).agg(
        F.expr(f"max(struct({value_cols})) AS latest")
    )
    return latest.select("geographyid", *extra_keys, "latest.*")


def get_active_places(states: DataFrame) -> DataFrame:
    """Return the non-deleted places from a table of latest states, with ``last_change_id``."""
    return states.filter("NOT is_deleted").selectExpr(
        "geographyid", "parentid", "name", "kind", "change_id AS last_change_id"
    )


def apply_changes(geography: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all changes to the geography. Duplicates and arrival order do not affect the result."""
    latest = get_latest_states(changes_to_states(changes))
    unchanged = geography_to_states(geography).join(latest, "geographyid", "anti")
    return get_active_places(unchanged.unionByName(latest))


def build_place_history(geography: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every place, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    A null bound is open-ended. Only a place's last change per timestamp is kept; a delete leaves a gap.
    """
    states = geography_to_states(geography).unionByName(
        get_latest_states(changes_to_states(changes), "changed_at")
    )
    with_valid_to = add_previous_non_null(
        states.selectExpr(
            "*", "changed_at IS NULL AS is_initial", "-unix_micros(changed_at) AS age"
        ),
        keys=["geographyid"],
        order=["is_initial", "age"],
        value=F.col("changed_at"),
        name="valid_to",
    )
    return with_valid_to.filter("NOT is_deleted").selectExpr(
        "geographyid",
        "changed_at AS valid_from",
        "valid_to",
        "parentid",
        "name",
        "kind",
    )
