"""Exact set-similarity join for items that share many members, such as areas that share searches or visitors.

Pairing all items of every member would be quadratic in the longest list or the most active crawler. Prefix
filtering (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007) avoids that without missing a
pair: two items that must share ``t`` members still share one after each drops a suffix of fewer than ``t``. An item's
most frequent members form its suffix and the rest its prefix. Candidate pairs are generated from the prefixes, and
suffix members are then looked up for those candidates only.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlake.operators.joins import join_lookup, apply_join_hint
from hearthlake.scratch import store

# A frequent member that must stay in the prefix is salted into tiles of this many items to spread it across tasks.
TILE_ITEMS = 512
MAX_TILES = 256
# An item's suffix members are looked up in buckets of about this size, to avoid skew on popular items.
BUCKET_MEMBERS = 4096

_PAIR_COLUMNS = ("small", "large", "n_small", "n_large")


def find_overlapping_pairs(
    memberships: DataFrame,
    min_shared: int = 1,
    min_jaccard: Fraction = Fraction(0),
    min_size: int = 1,
) -> DataFrame:
    """Return all item pairs that meet the thresholds: ``item_a`` < ``item_b``, ``n_shared``, ``n_a`` and ``n_b``.

    ``memberships`` has one row per ``item`` and ``member``, with the member's ``weight`` (the number of identical
    members it represents) and ``width`` (the number of items that contain it). It is read twice, so it should be
    materialized.
    """
    p, q = min_jaccard.as_integer_ratio()

    def meets_thresholds(overlap: str) -> str:
        return f"{overlap} >= {min_shared} AND ({overlap}) * {p + q} >= (n_small + n_large) * {p}"

    cutoffs = store(
        _compute_prefix_cutoffs(memberships, min_shared, min_jaccard).filter(
            f"n >= {max(min_shared, min_size)}"
        )
    )
    ranked = store(
        join_lookup(memberships.filter("width > 1"), apply_join_hint(cutoffs), ["item"])
    )

    # Count members up to the lower of the two cutoffs. Any other shared members are in the suffix of that item.
    candidates = (
        _count_prefix_overlaps(ranked.rows, f"n_small * {q} >= n_large * {p}")
        .withColumn("cut", F.least("small_cut", "large_cut"))
        .filter(meets_thresholds("counted + cut.set_aside"))
        .withColumn("item", F.expr("if(cut = small_cut, small, large)"))
    )
    other_members = apply_join_hint(ranked).selectExpr(
        "item AS _other", "member AS _member", "weight"
    )
    return (
        with_members_set_aside(candidates, apply_join_hint(ranked))
        .join(
            other_members,
            F.expr("if(item = small, large, small) = _other AND member = _member"),
            "left",
        )
        .groupBy(*_PAIR_COLUMNS, "counted")
        .agg(F.expr("counted + coalesce(sum(weight), 0) AS n_shared"))
        .filter(meets_thresholds("n_shared"))
        .selectExpr(
            "least(small, large) AS item_a",
            "greatest(small, large) AS item_b",
            "n_shared",
            "if(small < large, n_small, n_large) AS n_a",
            "if(small < large, n_large, n_small) AS n_b",
        )
    )


def with_members_set_aside(candidates: DataFrame, ranked: DataFrame) -> DataFrame:
    """Left-join each candidate to the suffix of its ``item``: every ``member`` beyond the candidate's ``cut``."""
    suffix_members = ranked.filter("width > as_small.width").selectExpr(
        "item AS _item",
        "pmod(xxhash64(member), as_small.buckets) AS _bucket",
        "member",
        "width",
    )
    bucketed = candidates.selectExpr(
        "*", "explode(sequence(0, cut.buckets - 1)) AS bucket"
    )
    return bucketed.join(
        suffix_members,
        F.expr("item = _item AND bucket = _bucket AND width > cut.width"),
        "left",
    )


def _compute_prefix_cutoffs(
    memberships: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Compute each item's size ``n``, maximum member width in its prefix, suffix weight and bucket count.

    The smaller item of a pair must share a larger fraction of its members, so it can use a longer suffix.
    """

    def build_cutoff(ratio: Fraction):
        in_prefix = f"from_widest >= {min_shared} AND from_widest * {ratio.denominator} >= n * {ratio.numerator}"
        return F.struct(
            F.expr(f"max(if({in_prefix}, width, 0)) AS width"),
            F.expr(f"max(if({in_prefix}, 0, from_widest)) AS set_aside"),
            F.expr(f"sum(n_members) div {BUCKET_MEMBERS} + 1 AS buckets"),
        )

    # Each window partition has one row per distinct width, so at most sqrt(2 * number of memberships) rows.
    width_desc_window = Window.partitionBy("item").orderBy(F.desc("width"))
    return (
        memberships.groupBy("item", "width")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("n_members"))
        .withColumn("from_widest", F.sum("weight").over(width_desc_window))
        .withColumn("n", F.sum("weight").over(Window.partitionBy("item")))
        .groupBy("item", "n")
        .agg(
            build_cutoff(2 * min_jaccard / (1 + min_jaccard)).alias("as_small"),
            build_cutoff(min_jaccard).alias("as_large"),
        )
    )


def _count_prefix_overlaps(ranked: DataFrame, size_filter: str) -> DataFrame:
    """Return candidate pairs, ``small`` item first, with the weight of their shared prefix members as ``counted``."""
    n_tiles = f"least(ceil(width / {TILE_ITEMS}), {MAX_TILES})"
    small_prefixes = ranked.filter("width <= as_small.width").selectExpr(
        "member",
        f"pmod(xxhash64(item), {n_tiles}) AS tile",
        "item AS small",
        "n AS n_small",
        "as_small AS small_cut",
    )
    large_prefixes = ranked.filter("width <= as_large.width").selectExpr(
        "member",
        f"explode(sequence(0, {n_tiles} - 1)) AS tile",
        "item AS large",
        "n AS n_large",
        "as_large AS large_cut",
        "weight",
    )
    return (
        small_prefixes.join(large_prefixes.hint("merge"), ["member", "tile"])
        .filter(
            f"(n_small < n_large OR n_small = n_large AND small < large) AND {size_filter}"
        )
        .groupBy(*_PAIR_COLUMNS, "small_cut", "large_cut")
        .agg(F.sum("weight").alias("counted"))
    )
