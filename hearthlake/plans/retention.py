"""Data retention jobs: archive old searches and permanently erase the searches of specific visitors.

Both jobs are idempotent and stage all rows before modifying a dataset. If one is interrupted, the next job on the lake
completes it. Country partitions with no deleted rows are not rewritten.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlake.errors import SetupError
from hearthlake.functions.times import search_day
from hearthlake.operators.cleaning import distinct_searches, filter_private
from hearthlake.operators.enrichment import explode_areas
from hearthlake.operators.filling import fill_bounds, filled_bounds
from hearthlake.operators.joins import (
    join_lookup,
    join_matching_nulls,
    apply_join_hint,
    collapse_duplicates_for_join,
)
from hearthlake.operators.sieve import BloomFilter, build_bloom_filter
from hearthlake.plans.load import build_seen_rows
from hearthlake.schema import CLEAN_FIELDS, FIELD_TYPES, SEARCH_FIELDS
from hearthlake.scratch import MaterializedTable, scratch_scope, store
from hearthlake.sinks.dataset import Dataset, isin_null_safe
from hearthlake.sinks.lake import Lake, StagedChange


def archive_searches(lake: Lake, archive_folder: str, before: date) -> Lake:
    """Move rows with a valid date earlier than ``before`` to an archive lake with the same two datasets.

    Archived searches remain in the deduplication history, so they are not stored again if redelivered.
    """
    archive = Lake(lake.spark, archive_folder)
    is_expired = F.coalesce(search_day() < before, F.lit(False))
    if archive.root.qualified() == lake.root.qualified():
        raise SetupError("the archive needs a folder of its own")
    lake.finish_pending()
    lake.require_loaded()
    with lake.change("archiving", repeatable=True) as change:
        archive_change = archive.join(change)
        # Clean row counts are collected during the write and used to estimate the enriched row counts.
        n_archived = n_retained = None
        for source, target in (
            (lake.clean, archive.clean),
            (lake.enriched, archive.enriched),
        ):
            _, metrics = archive_change.append(
                target,
                source.read().filter(is_expired),
                n_archived,
                touched=_collect_partitions(source),
            )
            n_archived, touched = metrics["n_rows"], metrics["touched"]
            if n_archived:
                n_retained = _overwrite_partitions(
                    change,
                    source,
                    _read_partitions(source, touched).filter(~is_expired),
                    touched,
                    n_retained,
                )
    return archive


def erase_visitors(lake: Lake, log: DataFrame, visitors: DataFrame) -> int:
    """Delete searches made only by ``visitors`` (``user_id``) according to ``log``, and return the number deleted.

    The lake stores no user IDs, so the log must contain all records of those searches. A search that an unknown visitor
    also made is retained. Distinct searches can be stored as identical rows; one copy is kept per retained search.
    """
    lake.finish_pending()
    lake.require_loaded()
    with scratch_scope(lake.spark), lake.change("erasure", repeatable=True) as change:
        target_visitors = store(
            visitors.select("user_id").distinct().withColumn("is_listed", F.lit(True))
        )
        erasure_filter = _build_erasure_filter(log, target_visitors)
        searches = _flag_erased_searches(erasure_filter.narrow(log), target_visitors)
        if lake.remembers_searches():
            erased = store(searches.filter("is_erased"))
            searches = join_matching_nulls(
                erasure_filter.narrow(lake.seen.read()),
                apply_join_hint(erased),
                SEARCH_FIELDS,
                "left",
            )
            _stage_deletions(
                change,
                lake.seen,
                store(build_seen_rows(erased.rows).selectExpr("*", "1L AS n_gone")),
                SEARCH_FIELDS,
            )
        candidates, unaffected = erasure_filter.split(lake.clean.read())
        copy_counts = _count_copies_to_delete(candidates, searches)
        if not copy_counts.measures["total"]:
            return 0
        change.replace(
            lake.clean,
            unaffected.unionByName(
                _expand_remaining_copies(copy_counts.rows, CLEAN_FIELDS)
            ),
        )
        area_deletions = explode_areas(
            copy_counts.rows.filter("n_gone > 0").drop("n_left")
        )
        keys = [column for column in area_deletions.columns if column != "n_gone"]
        _stage_deletions(
            change,
            lake.enriched,
            store(area_deletions.groupBy(*keys).agg(F.sum("n_gone").alias("n_gone"))),
            keys,
        )
        return copy_counts.measures["total"]


def _build_erasure_filter(
    log: DataFrame, target_visitors: MaterializedTable
) -> BloomFilter:
    """Build a Bloom filter for searches equal to a target visitor's after filling. Only these affect the erasure."""
    user_ids = target_visitors.rows.select(
        F.col("user_id").try_cast(log.schema["user_id"].dataType).alias("user_id")
    ).dropna()
    visitor_records = build_bloom_filter(user_ids, ["user_id"]).narrow(
        filter_private(log)
    )
    fill_exprs = filled_bounds()
    return build_bloom_filter(
        visitor_records,
        [
            fill_exprs.get(field, F.col(field)).cast(FIELD_TYPES[field])
            for field in CLEAN_FIELDS
        ],
    )


def _flag_erased_searches(
    log: DataFrame, target_visitors: MaterializedTable
) -> DataFrame:
    """Return distinct private searches, flagging those made only by target visitors as ``is_erased``."""
    visitor_searches = collapse_duplicates_for_join(
        target_visitors, filter_private(log).select(*SEARCH_FIELDS, "user_id")
    )
    flagged = join_lookup(
        visitor_searches, apply_join_hint(target_visitors), ["user_id"], "left"
    )
    return distinct_searches(
        flagged, F.expr("bool_and(is_listed IS NOT NULL) AS is_erased")
    )


def _count_copies_to_delete(clean: DataFrame, searches: DataFrame) -> MaterializedTable:
    """Count the copies of each distinct stored row to delete (``n_gone``) and to retain (``n_left``).

    A row matching an erased search keeps at most one copy per matching retained search. Other rows keep all copies.
    """
    filled_searches = fill_bounds(searches).selectExpr(
        *CLEAN_FIELDS, "if(is_erased, 'erased', 'kept') AS origin"
    )
    # The union must preserve the stored types. Casting every field would make query planning very slow.
    casts = {
        field: F.col(field).cast(dtype)
        for field, dtype in clean.dtypes
        if (field, dtype) not in filled_searches.dtypes
    }
    counts = (
        filled_searches.withColumns(casts)
        .unionByName(clean.withColumn("origin", F.lit("stored")))
        .groupBy(*CLEAN_FIELDS)
        .agg(
            *(
                F.expr(f"count_if(origin = '{origin}') AS n_{origin}")
                for origin in ("stored", "erased", "kept")
            )
        )
        .filter("n_stored > 0")
        .withColumn(
            "n_left", F.expr("if(n_erased > 0, least(n_stored, n_kept), n_stored)")
        )
    )
    return store(
        counts.selectExpr(*CLEAN_FIELDS, "n_stored - n_left AS n_gone", "n_left"),
        total=F.sum("n_gone"),
    )


def _stage_deletions(
    change: StagedChange,
    dataset: Dataset,
    deletions: MaterializedTable,
    keys: Sequence[str],
) -> None:
    """Stage a rewrite of the dataset that removes ``n_gone`` rows for each distinct key in ``deletions``."""
    if not deletions.n_rows:
        return
    rows = dataset.read()
    lookup = apply_join_hint(deletions).select(*keys, "n_gone")
    bloom_filter = build_bloom_filter(deletions.rows, keys)
    is_matched = F.col("n_gone").isNotNull()
    joined = join_matching_nulls(bloom_filter.narrow(rows), lookup, keys, "left")
    candidates = store(joined, touched=_collect_partitions(dataset, is_matched))
    touched = [row.value for row in candidates.measures["touched"]]
    is_rewritten = (
        isin_null_safe(dataset.partition_by, touched)
        if dataset.partition_by
        else F.lit(True)
    )
    matches = (
        candidates.rows.filter(is_matched).groupBy(*rows.columns, "n_gone").count()
    )
    # Rows with equal keys can differ only in their partition column.
    running_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(*rows.columns)
    )
    remaining_copies = _expand_remaining_copies(
        matches.withColumn("n_left", F.least("count", running_count - F.col("n_gone"))),
        rows.columns,
    )
    retained = (
        candidates.rows.filter(is_rewritten & ~is_matched)
        .drop("n_gone")
        .unionByName(remaining_copies)
    )
    # Stored rows are already clustered by partition, so unaffected rows are copied without a shuffle.
    _, unaffected = bloom_filter.split(rows.filter(is_rewritten))
    change.replace(
        dataset,
        unaffected.unionByName(dataset.clustered(retained, candidates.n_rows)),
        touched,
    )


def _expand_remaining_copies(
    copy_counts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Repeat each row ``n_left`` times and select the given columns."""
    return copy_counts.selectExpr("*", "explode(array_repeat(0, int(n_left)))").select(
        *columns
    )


def _collect_partitions(dataset: Dataset, condition: Column | None = None) -> Column:
    """Return an aggregate that collects one value per partition, optionally only for rows matching ``condition``.

    Values are wrapped in a struct so that ``collect_set`` does not drop null.
    """
    partition = F.struct(F.expr(dataset.partition_by or "0").alias("value"))
    return F.collect_set(
        partition if condition is None else F.when(condition, partition)
    )


def _read_partitions(dataset: Dataset, touched: list) -> DataFrame:
    return dataset.read(
        [row.value for row in touched] if dataset.partition_by else None
    )


def _overwrite_partitions(
    change: StagedChange,
    dataset: Dataset,
    rows: DataFrame,
    touched: list,
    n_expected: int | None,
) -> int:
    return change.replace(
        dataset, dataset.clustered(rows, n_expected), [row.value for row in touched]
    )
