"""Maintenance jobs for the enriched dataset: verification, backfills, compaction and geography updates.

Each job rewrites only the affected country partitions.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.operators.cleaning import private_searches
from hearthlake.operators.enrichment import add_place
from hearthlake.operators.hierarchy import TraversalResult
from hearthlake.plans.load import STORED_COUNTRY, build_clean_rows, build_enriched_rows
from hearthlake.scratch import store
from hearthlake.sinks.dataset import TARGET_FILE_BYTES, isin_null_safe
from hearthlake.sinks.lake import Lake

# Compact a partition if its average file is smaller, or any file is larger, than the target by more than this factor.
SIZE_TOLERANCE = 4


def reload_countries(
    log: DataFrame,
    places: TraversalResult,
    lake: Lake,
    countries: Collection[str | None],
) -> None:
    """Overwrite the given country partitions with rows built from ``log``. ``None`` selects the null partition."""
    lake.finish_pending()
    rows = build_enriched_rows(build_clean_rows(private_searches(log)), places).filter(
        isin_null_safe("country", countries)
    )
    lake.enriched.overwrite_partitions(lake.enriched.clustered(rows), countries)


def compact(lake: Lake, file_bytes: int = TARGET_FILE_BYTES) -> list[str | None]:
    """Rewrite partitions with poorly sized files into files of about ``file_bytes`` and return their countries."""

    def needs_compaction(sizes: list[int]) -> bool:
        too_small = (
            len(sizes) > 1 and sum(sizes) * SIZE_TOLERANCE < len(sizes) * file_bytes
        )
        return too_small or max(sizes, default=0) > file_bytes * SIZE_TOLERANCE

    lake.finish_pending()
    countries = [
        country
        for country, folder in lake.enriched.partitions().items()
        if needs_compaction(folder.file_sizes())
    ]
    if countries:
        with lake.change("compaction", repeatable=True) as change:
            change.replace(
                lake.enriched, lake.enriched.read(countries), countries, file_bytes
            )
    return countries


def reenrich(lake: Lake, places: TraversalResult) -> DataFrame:
    """Move each stored row to the country partition that its area maps to in ``places``.

    Return ``n_rows`` and ``n_areas`` per ``old_country`` and ``new_country`` pair, including unchanged pairs.
    """
    lake.finish_pending()
    area_counts = (
        lake.enriched.read()
        .groupBy("areaid", F.col("country").alias("old_country"))
        .count()
    )
    transitions = store(
        add_place(area_counts, places, f"{STORED_COUNTRY} AS new_country")
        .groupBy("old_country", "new_country")
        .agg(F.sum("count").alias("n_rows"), F.count("areaid").alias("n_areas")),
        n_stored=F.sum("n_rows"),
    )
    affected_countries = transitions.rows.filter(
        "NOT old_country <=> new_country"
    ).selectExpr("explode(array(old_country, new_country))")
    # Safe to collect: there is only one value per partition.
    countries = [country for (country,) in affected_countries.distinct().collect()]
    if countries:
        rows = add_place(
            lake.enriched.read(countries).drop("country"),
            places,
            f"{STORED_COUNTRY} AS country",
        )
        with lake.change("reenrichment", repeatable=True) as change:
            change.replace(
                lake.enriched,
                lake.enriched.clustered(rows, transitions.measures["n_stored"]),
                countries,
            )
    return transitions.rows


def verify_enriched(lake: Lake, places: TraversalResult) -> DataFrame:
    """Reconcile the enriched dataset row by row against the clean dataset and ``places``, without modifying data.

    Return per-country counts of expected, stored, missing (expected only) and stale (stored only) rows.
    """
    stored = lake.enriched.read()
    expected = build_enriched_rows(lake.clean.read(), places)
    return (
        stored.withColumn("is_stored", F.lit(True))
        .unionByName(expected.withColumn("is_stored", F.lit(False)))
        .groupBy(*stored.columns)
        .agg(
            F.expr("count_if(NOT is_stored) AS n_expected"),
            F.expr("count_if(is_stored) AS n_stored"),
        )
        .groupBy("country")
        .agg(
            F.expr("sum(n_expected) AS n_expected"),
            F.expr("sum(n_stored) AS n_stored"),
            F.expr("sum(greatest(n_expected - n_stored, 0)) AS n_missing"),
            F.expr("sum(greatest(n_stored - n_expected, 0)) AS n_stale"),
        )
    )


def compute_partition_stats(lake: Lake, *extra_keys: str) -> DataFrame:
    """Count the stored rows, distinct areas and data files in each country partition."""
    keys = ["country", *extra_keys]
    area_counts = (
        lake.enriched.read()
        .groupBy(*keys, "areaid", F.col("_metadata.file_name").alias("file"))
        .count()
    )
    return area_counts.groupBy(*keys).agg(
        F.sum("count").alias("n_rows"),
        F.count_distinct("areaid").alias("n_areas"),
        F.count_distinct("file").alias("n_files"),
    )
