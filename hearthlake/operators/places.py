"""Resolve each place's country and ancestor levels, and validate the geography hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.errors import DataError
from hearthlake.operators.hierarchy import (
    PathAggregate,
    TraversalResult,
    traverse_ancestors,
    nearest_value,
    root_value,
)

MAX_ERROR_EXAMPLES = 10

# The name length limit on local filesystems and HDFS, and the characters Spark escapes as %XX in partition paths.
MAX_FOLDER_NAME_BYTES = 255
_PARTITION_ESCAPE_PATTERN = r"""[\x00-\x1F"#%'*/:=?\[\\\]^{\x7F]"""

# A place's country is the name of its root, or null if no root is reachable.
COUNTRY = root_value("if(parentid = 0, name, NULL)")


def nearest_ancestor_value(kind: str, value: str = "geographyid") -> PathAggregate:
    """Return an aggregate that takes ``value`` from the nearest ancestor or self of a kind, e.g. ``municipality``."""
    return nearest_value(f"if(kind = '{kind}', {value}, NULL)")


def resolve_hierarchy(
    geography: DataFrame, *keep: str, **aggregates: PathAggregate
) -> TraversalResult:
    """Resolve each place's ``country`` and any additional path aggregates, retaining the columns in ``keep``."""
    return traverse_ancestors(geography, keep=keep, country=COUNTRY, **aggregates)


def resolve_countries(geography: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per place with ``geographyid``, ``parentid``, ``country`` and ``status``.

    With ``strict``, raise ``DataError`` if any place has no root.
    """
    resolved = resolve_hierarchy(geography, "parentid").rows.select(
        "geographyid", "parentid", "country", "status"
    )
    if strict:
        require_rooted(resolved)
    return resolved


def compare_geographies(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two geography snapshots, returning each changed place's ``effect``, ``old_country`` and ``new_country``.

    The effect is the first match among added, removed, moved, renamed, reclassified and inherited (the place's own row
    is unchanged but its country differs).
    """

    def resolve_snapshot(geography: DataFrame, alias: str) -> DataFrame:
        places = resolve_hierarchy(geography, "parentid", "name", "kind").rows
        return places.selectExpr(
            "geographyid", f"struct(parentid, name, kind, country) AS {alias}"
        )

    effect = """CASE WHEN old IS NULL THEN 'added'
                     WHEN new IS NULL THEN 'removed'
                     WHEN old.parentid IS DISTINCT FROM new.parentid THEN 'moved'
                     WHEN old.name IS DISTINCT FROM new.name THEN 'renamed'
                     WHEN old.kind IS DISTINCT FROM new.kind THEN 'reclassified'
                     WHEN old.country IS DISTINCT FROM new.country THEN 'inherited' END AS effect"""
    return (
        resolve_snapshot(before, "old")
        .join(resolve_snapshot(after, "new"), "geographyid", "full")
        .selectExpr(
            "geographyid",
            effect,
            "old.country AS old_country",
            "new.country AS new_country",
        )
        .filter("effect IS NOT NULL")
    )


def require_rooted(resolved: DataFrame) -> None:
    """Raise ``DataError`` with examples if any place's ``status`` is not ``'ok'``."""
    examples = (
        resolved.filter("status != 'ok'")
        .select("geographyid", "status")
        .take(MAX_ERROR_EXAMPLES)
    )
    if examples:
        examples_text = ", ".join(
            f"{place_id} ({status})" for place_id, status in examples
        )
        raise DataError(f"geography has places without a root, such as {examples_text}")


def require_unique_ids(geography: DataFrame) -> None:
    """Raise ``DataError`` with examples on null or duplicate ids. Duplicates would fan out the enrichment join."""
    counts = geography.groupBy("geographyid").count()
    examples = counts.filter("count > 1 OR geographyid IS NULL").take(
        MAX_ERROR_EXAMPLES
    )
    if examples:
        examples_text = ", ".join(str(row.geographyid) for row in examples)
        raise DataError(
            f"geography has repeated or missing ids, such as {examples_text}"
        )


def require_valid_partition_names(geography: DataFrame) -> None:
    """Raise ``DataError`` with examples if a root's name is too long for a partition directory name."""
    n_bytes = (
        len("country=")
        + F.octet_length("name")
        + 2 * F.regexp_count("name", F.lit(_PARTITION_ESCAPE_PATTERN))
    )
    examples = (
        geography.filter("parentid = 0")
        .filter(n_bytes > MAX_FOLDER_NAME_BYTES)
        .take(MAX_ERROR_EXAMPLES)
    )
    if examples:
        examples_text = ", ".join(str(row.geographyid) for row in examples)
        raise DataError(
            f"geography has countries whose name is too long for a folder, such as {examples_text}"
        )
