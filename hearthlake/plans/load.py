"""Main load job: clean, fill and enrich searches, then overwrite the lake's clean and enriched datasets.

All sources are read before any dataset is modified, so invalid input leaves the last successful output in place.
A failed load can simply be rerun; ``Lake.runs`` records whether the latest load succeeded and its per-stage row counts.

A ``mergeable`` load also stores its searches before filling, so that later deliveries can be merged into the lake.
"""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.concurrency import run_concurrently
from hearthlake.errors import DataError, SourceError
from hearthlake.functions.ids import list_length
from hearthlake.functions.times import search_week
from hearthlake.operators.cleaning import (
    is_broker_search,
    is_broker_traffic,
    is_empty,
    filter_private,
    private_searches,
)
from hearthlake.operators.enrichment import add_place, explode_areas
from hearthlake.operators.filling import fill_bounds
from hearthlake.operators.hierarchy import TraversalResult
from hearthlake.operators.parsing import (
    convert_records,
    drop_blank_lines,
    parse_raw_records,
    parse_records,
)
from hearthlake.operators.places import (
    resolve_hierarchy,
    require_valid_partition_names,
    require_unique_ids,
)
from hearthlake.schema import CLEAN_FIELDS, SEARCH_FIELDS
from hearthlake.scratch import observe_metrics, scratch_scope, store
from hearthlake.sinks.converted_logs import ConvertedLogs
from hearthlake.sinks.lake import Lake
from hearthlake.sinks.run_log import Run
from hearthlake.sources.geography import read_geography
from hearthlake.sources.log_files import read_lines

# Partition paths cannot distinguish an empty string from null.
STORED_COUNTRY = "nullif(country, '')"


@dataclass(frozen=True)
class LoadSummary:
    """The searches and quarantined lines from a batch of logs, with the row count after each cleaning stage.

    ``digest`` is deterministic for the same input lines.
    """

    searches: DataFrame
    quarantined: DataFrame
    stages: dict[str, int]
    digest: str
    measures: dict[str, Any]


def load_logs(
    spark: SparkSession,
    log_folder: str,
    geography_source: str,
    output: str,
    mergeable: bool = False,
    located: TraversalResult | None = None,
    **database: str,
) -> Lake:
    """Load a folder of JSON Lines logs, quarantining lines that are not valid records.

    ``database`` may specify the geography ``table`` and JDBC options, as in ``read_geography``. If the geography
    hierarchy is already resolved, pass it as ``located``; it is then validated but not resolved again.
    """
    lake = Lake(spark, output)
    lines = _read_input_lines(lake, log_folder)
    with scratch_scope(spark):
        geography = read_geography(spark, geography_source, **database)
        places, summary = run_concurrently(
            spark,
            lambda: resolve_validated_places(geography, located),
            lambda: deduplicate_and_summarize(parse_log_lines(lines)),
        )
        with lake.full_load("load", mergeable) as run:
            run.stages |= summary.stages
            _write_all(
                summary.searches, summary.quarantined, geography, places, lake, run
            )
    return lake


def load_from_database(
    spark: SparkSession,
    log_folder: str,
    database: str,
    table: str,
    output: str,
    **jdbc_options: str,
) -> Lake:
    """Run ``load_logs`` with a geography table from a SQLite file or a JDBC URL (usually with a ``driver`` option).

    Fails if the log folder contains no files, even when the lake is new.
    """
    if not read_lines(spark, log_folder).inputFiles():
        raise SourceError(f"there are no log files in {log_folder}")
    return load_logs(spark, log_folder, database, output, table=table, **jdbc_options)


def load_raw_logs(
    spark: SparkSession,
    raw_folder: str,
    geography_source: str,
    output: str,
    mergeable: bool = False,
    **database: str,
) -> Lake:
    """Convert raw logs into ``<output>/json_logs`` and load them like ``load_logs``."""
    lake = Lake(spark, output)
    lines = _read_input_lines(lake, raw_folder)
    logs = ConvertedLogs(spark, (lake.root / "json_logs").path)
    with scratch_scope(spark):
        geography = read_geography(spark, geography_source, **database)
        places = resolve_validated_places(geography)
        with lake.full_load("load from raw logs", mergeable) as run:
            metrics = logs.write(convert_records(lines), "overwrite")
            run.stages |= {"lines": metrics["n_rows"], "records": metrics["n_accepted"]}
            rejected_groups = drop_blank_lines(logs.rejected_lines()).groupBy(
                "source_file", "line", "reason"
            )
            quarantined = rejected_groups.agg(F.count("*").alias("n_copies"))
            _write_all(
                private_searches(logs.records()),
                quarantined,
                geography,
                places,
                lake,
                run,
            )
    return lake


def load_searches(
    log: DataFrame, places: TraversalResult, lake: Lake, mergeable: bool = False
) -> None:
    """Load records that are already typed. ``places`` comes from ``resolve_validated_places``."""
    with lake.full_load("load", mergeable) as run:
        _write_datasets(private_searches(log), places, lake, run)


def load_clean_only(spark: SparkSession, log_folder: str, output: str) -> Lake:
    """Write only the clean dataset and the quarantine, which do not require geography data."""
    lake = Lake(spark, output)
    with scratch_scope(spark):
        summary = deduplicate_and_summarize(
            parse_log_lines(_read_input_lines(lake, log_folder))
        )
        with lake.full_load("load of clean data") as run:
            run.stages |= summary.stages
            lake.quarantine.write(summary.quarantined)
            _write_clean(summary.searches, lake, run)
    return lake


def resolve_validated_places(
    geography: DataFrame, located: TraversalResult | None = None
) -> TraversalResult:
    """Resolve each place's country, raising on duplicate IDs or country names that are invalid partition names.

    ``located`` is an optional precomputed result of ``resolve_hierarchy`` for this geography.
    """
    require_unique_ids(geography)
    require_valid_partition_names(geography)
    return located or resolve_hierarchy(geography)


def parse_log_lines(lines: DataFrame, raw: bool = False) -> DataFrame:
    """Parse JSON or ``raw`` lines into search fields. Invalid lines get null fields and a ``rejected`` struct."""
    rejected_expr = "if(problem IS NULL, NULL, struct(source_file, line, problem AS reason)) AS rejected"
    return (parse_raw_records if raw else parse_records)(lines).selectExpr(
        *SEARCH_FIELDS, rejected_expr
    )


def deduplicate_and_summarize(
    parsed_lines: DataFrame, **measures: Column
) -> LoadSummary:
    """Deduplicate ``parse_log_lines`` output in one pass, materializing only private searches and rejected lines.

    The aggregates in ``measures`` are computed over the materialized rows in the same pass.
    """
    is_record = F.isnull("rejected")
    not_empty = ~is_empty()
    is_clean = not_empty & ~is_broker_traffic()
    deduplicated, observation = observe_metrics(
        parsed_lines.groupBy(*SEARCH_FIELDS, "rejected").agg(
            F.count("*").alias("n_copies")
        ),
        lines=F.zeroifnull(F.sum("n_copies")),
        records=F.zeroifnull(F.sum(F.when(is_record, F.col("n_copies")))),
        distinct=F.count_if(is_record),
        not_empty=F.count_if(not_empty),
        no_broker=F.count_if(not_empty & ~is_broker_search()),
        clean=F.count_if(is_clean),
    )
    checksum = F.hex(F.bit_xor(F.xxhash64(*deduplicated.columns)))
    materialized = store(
        deduplicated.filter(is_clean | ~is_record), checksum=checksum, **measures
    )
    stage_counts = {
        stage: n_rows for stage, n_rows in observation.get.items() if stage != "n_rows"
    }
    quarantined = drop_blank_lines(materialized.rows.select("rejected.*", "n_copies"))
    digest = f"{materialized.n_rows}-{materialized.measures['checksum']}"
    return LoadSummary(
        filter_private(materialized.rows),
        quarantined,
        stage_counts,
        digest,
        materialized.measures,
    )


def build_seen_rows(searches: DataFrame) -> DataFrame:
    """Build deduplication history (``seen``) rows from distinct private searches."""
    return searches.selectExpr(*SEARCH_FIELDS).withColumn(
        "search_week", search_week().cast("string")
    )


def build_clean_rows(searches: DataFrame) -> DataFrame:
    """Build clean dataset rows from distinct private searches."""
    return fill_bounds(searches.selectExpr(*CLEAN_FIELDS))


def build_enriched_rows(clean_rows: DataFrame, places: TraversalResult) -> DataFrame:
    """Build enriched dataset rows by exploding each clean row's areas and adding the country."""
    return add_place(explode_areas(clean_rows), places, f"{STORED_COUNTRY} AS country")


def _read_input_lines(lake: Lake, folder: str) -> DataFrame:
    """Read the folder's log lines, raising if a missing delivery would overwrite a populated lake with no data."""
    lines = read_lines(lake.spark, folder)
    if lake.clean.exists() and lines.isEmpty() and not lake.clean.read().isEmpty():
        raise SourceError(
            f"there are no log lines in {folder} to replace the content of {lake.root.path}"
        )
    return lines


def _write_all(
    searches: DataFrame,
    quarantined: DataFrame,
    geography: DataFrame,
    places: TraversalResult,
    lake: Lake,
    run: Run,
) -> None:
    run_concurrently(
        lake.spark,
        lambda: lake.quarantine.write(quarantined),
        lambda: lake.place_names.write(geography.select("geographyid", "name")),
        lambda: _write_datasets(searches, places, lake, run),
    )


def _write_datasets(
    searches: DataFrame, places: TraversalResult, lake: Lake, run: Run
) -> None:
    """Write each dataset from the stored output of the previous one, so the searches are computed only once."""
    if run.mergeable:
        lake.seen.write(build_seen_rows(searches))
        searches = lake.seen.read()
    run.stages["enriched"] = n_areas = _write_clean(searches, lake, run)
    metrics = lake.enriched.write(
        build_enriched_rows(lake.clean.read(), places),
        n_areas,
        with_country=F.count("country"),
    )
    _reconcile_row_count(run, "enriched", metrics["n_rows"])
    run.stages["with_country"] = metrics["with_country"]


def _write_clean(searches: DataFrame, lake: Lake, run: Run) -> int:
    """Write the clean dataset and return the total length of its ``areaids`` arrays."""
    n_areas = list_length("areaids")
    metrics = lake.clean.write(
        build_clean_rows(searches),
        with_areas=F.count_if(n_areas > 0),
        n_areas=F.sum(n_areas),
    )
    _reconcile_row_count(run, "clean", metrics["n_rows"])
    run.stages["with_areas"] = metrics["with_areas"]
    return metrics["n_areas"] or 0


def _reconcile_row_count(run: Run, stage: str, n_written: int) -> None:
    if run.stages.setdefault(stage, n_written) != n_written:
        raise DataError(
            f"{n_written} {stage} rows were written, but {run.stages[stage]} were expected"
        )
