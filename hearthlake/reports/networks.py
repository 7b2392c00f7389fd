"""Graph reports on areas and brokers: similarity, PageRank and connected components."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.functions.ids import distinct_ids
from hearthlake.operators import sessions
from hearthlake.operators.cleaning import is_broker_traffic, records, visitor_rows
from hearthlake.operators.components import connected_components
from hearthlake.operators.joins import join_lookup, apply_join_hint
from hearthlake.operators.overlap import find_overlapping_pairs
from hearthlake.operators.pagerank import pagerank
from hearthlake.reports import inputs
from hearthlake.scratch import store
from hearthlake.sources import tables


def cosearched_area_pairs(
    spark: SparkSession, folder: str, min_searches: int = 3
) -> DataFrame:
    """Find likely alternative areas: pairs that co-occur in at least ``min_searches`` clean searches.

    ``n_both`` is the co-occurrence count, and ``n_a`` and ``n_b`` are the search counts of each area. ``jaccard`` is
    their Jaccard similarity, and ``lift`` is the ratio of observed co-occurrences to those expected by chance.
    """
    area_sets = store(
        inputs.read_area_sets(spark, folder), n_searches=F.sum("n_searches")
    )
    return find_overlapping_pairs(
        _build_set_memberships(area_sets.rows), min_searches
    ).selectExpr(
        "item_a AS area_a",
        "item_b AS area_b",
        "n_shared AS n_both",
        "n_a",
        "n_b",
        "n_shared / (n_a + n_b - n_shared) AS jaccard",
        f"double(n_shared) * {area_sets.measures['n_searches'] or 0} / (double(n_a) * n_b) AS lift",
    )


def area_market_clusters(
    spark: SparkSession,
    folder: str,
    min_searches: int = 5,
    min_jaccard: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Cluster all searched areas into markets based on search patterns rather than administrative boundaries.

    Two areas share an edge if they co-occur in at least ``min_searches`` clean searches with a Jaccard similarity of at
    least ``min_jaccard``. Each connected component is a market, and ``market_id`` is its smallest area id.
    """
    memberships = _build_set_memberships(
        store(inputs.read_area_sets(spark, folder)).rows
    )
    edges = find_overlapping_pairs(memberships, min_searches, min_jaccard).select(
        "item_a", "item_b"
    )
    markets = connected_components(
        memberships.selectExpr("item AS areaid").distinct(), "areaid", edges
    )
    return markets.selectExpr(
        "areaid", "component AS market_id", "component_size AS market_size"
    )


def similar_area_audiences(
    spark: SparkSession,
    folder: str,
    min_visitors: int = 5,
    min_similarity: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Find pairs of areas with similar visitor sets, whether or not they appear in the same searches.

    Both areas must have at least ``min_visitors`` visitors. ``n_shared`` counts their common visitors, and
    ``similarity`` is the Jaccard similarity. The result is exact, with no false negatives.
    """
    memberships = _build_visitor_memberships(tables.search_log(spark, folder))
    return find_overlapping_pairs(
        memberships, min_jaccard=min_similarity, min_size=min_visitors
    ).selectExpr(
        "item_a AS area_a",
        "item_b AS area_b",
        "n_shared",
        "n_shared / (n_a + n_b - n_shared) AS similarity",
    )


def area_flow_rank(
    spark: SparkSession, folder: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score areas by PageRank over visitors' transitions within a session.

    A transition goes from the first area of one record to that of the next, if different. ``n_in`` and ``n_out`` count
    an area's incoming and outgoing transitions, and ``score`` is its PageRank.
    """
    visits = sessions.get_timestamped_visits(
        tables.search_log(spark, folder)
    ).withColumn("areaid", F.get("areaids", 0))
    transitions = (
        sessions.pair_consecutive_records(visits.filter("areaid IS NOT NULL"), "areaid")
        .filter("earlier.areaid != areaid")
        .groupBy(F.expr("earlier.areaid AS source"), F.expr("areaid AS target"))
        .agg(F.count("*").alias("weight"))
    )
    return pagerank(transitions, iterations, damping).withColumnRenamed(
        "node", "areaid"
    )


def broker_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each broker's record count and network, the connected component formed by shared records.

    ``network_id`` is the smallest broker id in the network. Linking each record's brokers to the one with the smallest
    id yields the same components as linking all pairs.
    """
    broker_rows = tables.search_log(spark, folder).filter(is_broker_traffic())
    edges = store(
        records(
            broker_rows,
            F.expr("array_append(coalesce(brokerids, array()), brokerid) AS named"),
        )
        .select(
            F.array_min("named").alias("smallest"),
            F.explode(distinct_ids("named")).alias("brokerid"),
        )
        .groupBy("smallest", "brokerid")
        .count()
    ).rows
    brokers = edges.groupBy("brokerid").agg(F.sum("count").alias("n_records"))
    networks = connected_components(
        brokers, "brokerid", edges.select("smallest", "brokerid")
    )
    return networks.selectExpr(
        "brokerid",
        "n_records",
        "component AS network_id",
        "component_size AS network_size",
    )


def _build_set_memberships(area_sets: DataFrame) -> DataFrame:
    return area_sets.selectExpr(
        "set_id AS member",
        "n_searches AS weight",
        "array_size(areaids) AS width",
        "areaids",
    ).selectExpr("member", "weight", "width", "explode(areaids) AS item")


def _build_visitor_memberships(search_log: DataFrame) -> DataFrame:
    """Build visitor-area memberships, collapsing visitors with identical area sets (e.g. bots) to one weighted member.

    Sets are compared by a 128-bit fingerprint to avoid collecting a visitor's areas into a single row.
    """
    mentions = visitor_rows(search_log).selectExpr(
        "user_id AS member", "explode(areaids) AS item"
    )
    visitor_areas = store(mentions.filter("item IS NOT NULL").distinct()).rows
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(salt), "item")) for salt in range(2))
    )
    representatives = store(
        visitor_areas.groupBy("member")
        .agg(F.count("*").alias("width"), fingerprint.alias("fingerprint"))
        .groupBy("width", "fingerprint")
        .agg(F.min("member").alias("member"), F.count("*").alias("weight"))
        .drop("fingerprint")
    )
    return join_lookup(visitor_areas, apply_join_hint(representatives), ["member"])
