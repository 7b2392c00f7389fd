"""Recommend areas that a visitor has not searched yet but is likely to.

Two areas are linked when a visitor first searched one right after the other, so the number of links grows only
linearly with the log. Each area in a visitor's history yields its linked areas as candidates, each candidate takes its
highest score, and the most popular areas fill the remaining slots. Pruning is lossless: with ``h`` areas in the
history, the top ``k`` new ones are among the first ``h + k`` candidates of each, so only those are looked up.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlake.functions.ids import distinct_ids
from hearthlake.functions.times import received_before
from hearthlake.models import TRAINING_END
from hearthlake.operators.cleaning import visitor_records
from hearthlake.operators.joins import join_lookup, join_matching_nulls, apply_join_hint
from hearthlake.operators.ordered import add_previous_non_null, add_running_sum
from hearthlake.scratch import MaterializedTable, store
from hearthlake.sources import tables

# Related areas are looked up in pages, so that no join key matches more rows than this.
PAGE_SIZE = 32
# Every visitor joins to the most popular areas, so that hot key is salted across this many tasks.
N_SALTS = 256

# Areas in one search share a timestamp, and each visitor breaks the tie with one of this many orderings. Using several
# links a short list well; using few keeps a long list that many visitors send from linking all of its pairs.
N_ORDERS = 8

# Fixed-point scale: votes per unit of weight. Unlike floating-point sums, integer sums do not depend on order.
VOTES = 1000


def recommend_areas(
    spark: SparkSession,
    folder: str,
    n_suggestions: int = 10,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Recommend new areas to every visitor with a history. Scores above 1 come from links, others from popularity."""
    log = tables.search_log(spark, folder).filter(received_before(training_end))
    known_areas = store(_compute_area_interest(log)).rows
    visitors = store(known_areas.groupBy("user_id").agg(F.count("*").alias("n_known")))
    history = join_lookup(known_areas, apply_join_hint(visitors), ["user_id"])
    candidates = _generate_candidates(
        history, visitors.rows, _rank_related_areas(history), n_suggestions
    )
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "areaid")
    return (
        candidates.unionByName(
            known_areas.selectExpr("user_id", "areaid", "true AS is_known"),
            allowMissingColumns=True,
        )
        .groupBy("user_id", "areaid")
        .agg(F.max("score").alias("score"), F.max("is_known").alias("is_known"))
        .filter("is_known IS NULL")
        .withColumn("area_rank", F.row_number().over(rank_window))
        .filter(F.col("area_rank") <= n_suggestions)
        .select("user_id", "area_rank", "areaid", "score")
    )


def _compute_area_interest(log: DataFrame) -> DataFrame:
    """Return one row per visitor and area, with the first search time (``found``) and an ``interest`` score."""
    return (
        visitor_records(log, "received_at", distinct_ids("areaids").alias("areaids"))
        .selectExpr(
            "user_id",
            "received_at",
            "array_size(areaids) AS n_listed",
            "explode(areaids) AS areaid",
        )
        .groupBy("user_id", "areaid")
        .agg(
            F.expr("min(received_at) AS found"),
            F.expr(f"sqrt(sum(ceil({VOTES} / n_listed)) / {VOTES}) AS interest"),
        )
    )


def _rank_related_areas(history: DataFrame) -> MaterializedTable:
    """Rank the areas linked to each ``seed`` area. The null seed ranks all areas by popularity."""
    tiebreaker = f"xxhash64(pmod(xxhash64(user_id), {N_ORDERS}), areaid) AS lot"
    with_tiebreaker = history.selectExpr(
        "user_id", "areaid", "found", "n_known", tiebreaker
    )
    lagged = add_previous_non_null(
        with_tiebreaker,
        ["user_id"],
        ["found", "lot", "areaid"],
        F.col("areaid"),
        "previous",
    )
    # Down-weight visitors who search many areas, as they carry little signal about any one pair.
    links = lagged.filter("previous IS NOT NULL").selectExpr(
        "stack(2, previous, areaid, areaid, previous) AS (seed, areaid)",
        f"ceil({VOTES} / sqrt(n_known)) AS votes",
    )
    popularity = history.selectExpr("bigint(NULL) AS seed", "areaid", "1L AS votes")
    totals = (
        links.union(popularity)
        .groupBy("seed", "areaid")
        .agg(F.sum("votes").alias("votes"))
    )
    ranked = add_running_sum(
        totals.selectExpr("*", "-votes AS order", "1 AS one"),
        ["seed"],
        ["order", "areaid"],
        "one",
    )
    return store(
        ranked.selectExpr(
            "seed", "areaid", "votes", "running AS rank", "total AS n_leads"
        )
    )


def _generate_candidates(
    history: DataFrame,
    visitors: DataFrame,
    related_areas: MaterializedTable,
    n_suggestions: int,
) -> DataFrame:
    """Return each visitor's candidates as ``areaid`` and ``score``, including already searched areas and duplicates."""
    history_seeds = history.selectExpr(
        "user_id", "n_known", "areaid AS seed", "interest"
    )
    seeds = history_seeds.unionByName(visitors, allowMissingColumns=True)
    related_counts = (
        apply_join_hint(related_areas).filter("rank = 1").select("seed", "n_leads")
    )
    page_requests = (
        _join_salted(seeds, related_counts, ["seed"], "seed IS NULL")
        .withColumn("depth", F.expr(f"least(n_leads, n_known + {n_suggestions})"))
        .withColumn(
            "page", F.expr(f"explode(sequence(0, (depth - 1) div {PAGE_SIZE}))")
        )
    )
    pages = (
        apply_join_hint(related_areas)
        .withColumn("page", F.expr(f"(rank - 1) div {PAGE_SIZE}"))
        .drop("n_leads")
    )
    score = f"if(seed IS NULL, 1 / (1 + rank), 1 + interest * votes / {VOTES} / n_leads) AS score"
    candidates = _join_salted(
        page_requests, pages, ["seed", "page"], "seed IS NULL AND page = 0"
    ).filter("rank <= depth")
    return candidates.selectExpr("user_id", "areaid", score)


def _join_salted(
    df: DataFrame, lookup: DataFrame, keys: list[str], is_hot_key: str
) -> DataFrame:
    """Join with salting to avoid skew, replicating the few lookup rows that every visitor matches."""
    salted = df.withColumn(
        "salt", F.expr(f"if({is_hot_key}, pmod(hash(user_id), {N_SALTS}), 0)")
    )
    replicated = lookup.withColumn(
        "salt", F.expr(f"explode(sequence(0, if({is_hot_key}, {N_SALTS - 1}, 0)))")
    )
    return join_matching_nulls(salted, replicated, [*keys, "salt"]).drop("salt")
