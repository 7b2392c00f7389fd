"""Incrementally merge deliveries of log records into the lake without reloading its history.

Two searches are duplicates if they were equal before their bounds were filled, which the clean dataset cannot show.
The lake therefore keeps a deduplication history of unfilled searches, partitioned by search week. Duplicates share
a date, so each delivery is compared only against the week partitions it covers.
"""

from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.concurrency import run_concurrently
from hearthlake.errors import SetupError
from hearthlake.functions.times import received_before, search_week, utc_month
from hearthlake.operators.cleaning import private_searches
from hearthlake.operators.hierarchy import TraversalResult
from hearthlake.operators.joins import join_lookup, join_matching_nulls, apply_join_hint
from hearthlake.operators.parsing import convert_literals, parse_records
from hearthlake.operators.sieve import BYTES_PER_KEY, USEFUL_KEYS, build_bloom_filter
from hearthlake.plans.load import (
    build_clean_rows,
    build_enriched_rows,
    parse_log_lines,
    build_seen_rows,
    deduplicate_and_summarize,
)
from hearthlake.schema import FIELD_TYPES, SEARCH_FIELDS
from hearthlake.scratch import scratch_scope, store
from hearthlake.sinks.dataset import Dataset
from hearthlake.sinks.lake import Lake, StagedChange

# If a delivery is too large for a Bloom filter, prefilter history by hash when it has over this many times the rows.
LARGE_HISTORY_RATIO = 4

_REPORT_COUNTS = (
    "n_input",
    "n_clean_added",
    "n_enriched_added",
    "n_clean_total",
    "n_enriched_total",
)
_REPORT_SCHEMA = pa.schema(
    [("delivery", pa.date32()), *((column, pa.int64()) for column in _REPORT_COUNTS)]
)


@dataclass(frozen=True)
class MergeResult:
    """A delivery's input row count and the number of rows added to each dataset."""

    n_input: int
    n_clean_added: int
    n_enriched_added: int


@dataclass(frozen=True)
class _Delivery:
    """A delivery's ``rows``, row count, distinct private ``searches`` and the ``weeks`` its valid dates cover."""

    rows: DataFrame
    n_rows: int
    searches: DataFrame
    weeks: list[str]


def merge_delivery(
    delivery: DataFrame, places: TraversalResult, lake: Lake
) -> MergeResult:
    """Append the delivery's new searches to the clean and enriched datasets, updating both or neither.

    The merge is idempotent, so it is safe to retry after a failure.
    """
    require_mergeable(lake)
    with scratch_scope(lake.spark), lake.change("delivery", repeatable=True) as change:
        n_rows, weeks = delivery.agg(F.count("*"), _collect_weeks()).first()
        return _stage_new_searches(
            _Delivery(delivery, n_rows, private_searches(delivery), weeks),
            places,
            lake,
            change,
        )


def merge_logs(
    places: TraversalResult,
    lake: Lake,
    json_lines: DataFrame | None = None,
    raw_lines: DataFrame | None = None,
) -> MergeResult:
    """Merge JSON log lines, raw log lines or both, like ``merge_delivery``. Invalid lines are quarantined once."""
    parsed_inputs = [
        parse_log_lines(lines, raw)
        for lines, raw in ((json_lines, False), (raw_lines, True))
        if lines is not None
    ]
    return merge_parsed_lines(reduce(DataFrame.union, parsed_inputs), places, lake)


def merge_parsed_lines(
    parsed_lines: DataFrame,
    places: TraversalResult,
    lake: Lake,
    name: str | None = None,
) -> MergeResult:
    """Merge ``parse_log_lines`` output unless a delivery with this name (or digest, if unnamed) was already applied."""
    require_mergeable(lake)
    with scratch_scope(lake.spark):
        summary = deduplicate_and_summarize(parsed_lines, weeks=_collect_weeks())
        # A full load overwrites all earlier deliveries, so they can be merged again afterwards.
        name = f"after-load-{lake.runs.last_number()}-{name or summary.digest}"
        if lake.has_applied(name):
            return MergeResult(summary.stages["lines"], 0, 0)
        delivery = _Delivery(
            summary.searches,
            summary.stages["clean"],
            summary.searches,
            summary.measures["weeks"],
        )
        with lake.change(name) as change:
            _, result = run_concurrently(
                lake.spark,
                lambda: change.append(lake.quarantine, summary.quarantined),
                lambda: _stage_new_searches(delivery, places, lake, change),
            )
            return replace(result, n_input=summary.stages["lines"])


def require_mergeable(lake: Lake) -> None:
    """Complete any interrupted change, and raise if the lake cannot deduplicate against its existing searches."""
    lake.finish_pending()
    if not lake.remembers_searches():
        raise SetupError(
            f"{lake.root.path} cannot recognise repeats; start it from a mergeable load or from nothing"
        )


def recover_unconverted(places: TraversalResult, lake: Lake) -> MergeResult:
    """Merge valid raw lines that were quarantined because they were loaded without being converted.

    The quarantine is left unchanged as an audit trail of what was delivered. Recovery is idempotent.
    """
    if not lake.quarantine.exists():
        return MergeResult(0, 0, 0)
    converted = convert_literals(lake.quarantine.read().select("line"))
    return merge_delivery(
        parse_records(converted, "json_line").filter("problem IS NULL"), places, lake
    )


def split_deliveries_by_month(log: DataFrame) -> dict[date, DataFrame]:
    """Split records by the calendar month received, in chronological order, keyed by the first day of the month."""
    months = sorted(log.agg(F.collect_set(utc_month("received_at"))).first()[0])
    next_months = ((month + timedelta(days=31)).replace(day=1) for month in months)
    return {
        month: log.filter(~received_before(month) & received_before(next_month))
        for month, next_month in zip(months, next_months)
    }


def merge_deliveries(
    deliveries: dict[date, DataFrame], places: TraversalResult, lake: Lake
) -> DataFrame:
    """Merge deliveries sequentially, and report the rows added and the running totals after each one."""
    lake.finish_pending()
    n_clean, n_enriched = (
        dataset.read().count() if dataset.exists() else 0
        for dataset in (lake.clean, lake.enriched)
    )
    report = []
    for day, delivery in deliveries.items():
        result = merge_delivery(delivery, places, lake)
        n_clean += result.n_clean_added
        n_enriched += result.n_enriched_added
        report.append(
            {
                "delivery": day,
                **asdict(result),
                "n_clean_total": n_clean,
                "n_enriched_total": n_enriched,
            }
        )
    return lake.spark.createDataFrame(pa.Table.from_pylist(report, _REPORT_SCHEMA))


def _collect_weeks() -> Column:
    """Return an aggregate that collects the distinct week partition values of valid search dates."""
    return F.collect_set(search_week().cast("string"))


def _stage_new_searches(
    delivery: _Delivery, places: TraversalResult, lake: Lake, change: StagedChange
) -> MergeResult:
    """Stage the delivery's searches that are not already in the deduplication history."""
    new_searches = delivery.searches
    if lake.seen.exists():
        new_searches = join_matching_nulls(
            new_searches,
            _find_duplicate_candidates(lake.seen, delivery),
            SEARCH_FIELDS,
            "anti",
        )
    new_searches, seen_metrics = change.append(
        lake.seen, build_seen_rows(new_searches), expected_rows=delivery.n_rows
    )
    if not seen_metrics["n_rows"] and lake.clean.exists():
        return MergeResult(delivery.n_rows, 0, 0)
    clean_rows = build_clean_rows(new_searches)
    (_, clean_metrics), (_, enriched_metrics) = run_concurrently(
        lake.spark,
        lambda: change.append(lake.clean, clean_rows),
        lambda: change.append(
            lake.enriched,
            build_enriched_rows(clean_rows, places),
            expected_rows=seen_metrics["n_rows"],
        ),
    )
    return MergeResult(
        delivery.n_rows, clean_metrics["n_rows"], enriched_metrics["n_rows"]
    )


def _find_duplicate_candidates(seen: Dataset, delivery: _Delivery) -> DataFrame:
    """Return the stored searches for the delivery's weeks, prefiltered by hash when cheaper than a full shuffle.

    A Bloom filter is applied during the scan. If the delivery would saturate it, a semi join on hashes is used instead.
    """
    weeks = {*delivery.weeks, None}
    history = seen.read(weeks)
    if delivery.n_rows <= USEFUL_KEYS:
        if seen.size(weeks) <= BYTES_PER_KEY * delivery.n_rows:
            return history
        typed_keys = [F.col(field).cast(dtype) for field, dtype in FIELD_TYPES.items()]
        return build_bloom_filter(delivery.rows, typed_keys).narrow(history)
    if history.count() <= LARGE_HISTORY_RATIO * delivery.n_rows:
        return history
    fingerprint = F.xxhash64(*SEARCH_FIELDS).alias("fingerprint")
    delivery_fingerprints = delivery.rows.select(fingerprint).distinct()
    matched_fingerprints = store(
        history.select(fingerprint).join(delivery_fingerprints, "fingerprint", "semi")
    )
    return join_lookup(
        history.select(*SEARCH_FIELDS, fingerprint),
        apply_join_hint(matched_fingerprints),
        ["fingerprint"],
        "semi",
    )
