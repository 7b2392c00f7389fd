"""Search demand by location and time. A search counts once per place, even if several of its areas are in it."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlake.functions.times import search_day, search_month
from hearthlake.operators.cleaning import is_sale_or_rent
from hearthlake.operators.enrichment import add_place, enrich, explode_areas
from hearthlake.operators.hierarchy import traverse_ancestors, collect_path
from hearthlake.reports import inputs
from hearthlake.scratch import store
from hearthlake.sinks.lake import Lake
from hearthlake.sources import tables


def country_demand_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute four demand metrics per country. Areas without a country are grouped into a separate row.

    ``n_rows`` counts area mentions in clean searches, ``n_searches`` the searches and ``n_areas`` the distinct areas.
    ``weighted_searches`` splits each search evenly across its areas, so long area lists do not dominate and ``share``
    sums to 1 across countries.
    """
    searches = inputs.searches(spark, folder, F.expr("array_size(areaids) AS n_listed"))
    totals = (
        _aggregate_demand_by_area(
            enrich(searches, inputs.read_places(spark, folder)),
            [],
            F.expr("sum(1 / n_listed) AS weight"),
        )
        .groupBy("country")
        .agg(*_demand_totals(), F.expr("sum(weight) AS weighted_searches"))
    )
    country_totals = store(totals, weight=F.sum("weighted_searches"))
    return country_totals.rows.withColumn(
        "share", F.col("weighted_searches") / country_totals.measures["weight"]
    )


def lake_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily demand and the top area per country, using only the lake's clean and enriched datasets.

    Areas without a country and searches without a valid date are grouped separately. ``n_rows`` counts area mentions,
    ``n_searches`` the searches and ``n_areas`` the distinct areas. ``top_areaid`` is the most searched area, with ties
    broken by the smallest id.
    """
    lake = Lake(spark, folder)
    searches = inputs.read_stored_searches(lake).select(
        "search_id", "areaids", search_day().alias("search_day")
    )
    top_area = F.expr(
        "min(if(areaid IS NULL, NULL, struct(-n_naming, areaid))).areaid AS top_areaid"
    )
    return (
        _aggregate_demand_by_area(
            enrich(searches, inputs.read_stored_places(lake)), ["search_day"]
        )
        .groupBy("country", "search_day")
        .agg(*_demand_totals(), top_area)
    )


def demand_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of dated clean searches by country, listing type, category and month, for pivot tables.

    ``rolled_up`` is the grouping id, a bitmask (8, 4, 2, 1) of the rolled-up dimensions that distinguishes subtotals
    from real nulls. In cross-country totals, a search is attributed to only one of its countries. This keeps all counts
    additive, so the cube can be built from a small pre-aggregate.
    """
    searches = inputs.searches(
        spark, folder, "listingtype", "category", search_month().alias("search_month")
    )
    dimensions = ["country", "listingtype", "category", "search_month"]
    base_counts = (
        enrich(searches, inputs.read_places(spark, folder))
        .groupBy("search_id", *dimensions[1:])
        .agg(F.collect_set("country").alias("countries"))
        .selectExpr("posexplode(countries) AS (position, country)", *dimensions[1:])
        .groupBy(*dimensions)
        .agg(
            F.expr("count(search_month) AS n_all"),
            F.expr("count_if(position = 0) AS n_first"),
        )
        .filter("n_all > 0")
    )
    return (
        base_counts.cube(*dimensions)
        .agg(
            F.expr("int(grouping_id()) AS rolled_up"),
            F.expr("if(grouping(country) = 1, sum(n_first), sum(n_all)) AS n_searches"),
        )
        .select("rolled_up", *dimensions, "n_searches")
    )


def daily_demand_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Build a daily time series of dated clean searches per country, with missing days zero-filled for charting.

    ``mean_7d`` is the 7-day moving average (null until the window is full), ``week_ratio`` is the ratio to the same day
    of the previous week, and ``n_to_date`` is the running total.
    """
    window_spec = "PARTITION BY country ORDER BY search_day"
    return inputs.fill_missing_days(
        inputs.read_daily_searches(spark, folder)
    ).selectExpr(
        "*",
        f"if(row_number() OVER ({window_spec}) >= 7, avg(n_searches) OVER ({window_spec} ROWS 6 PRECEDING), NULL) AS mean_7d",
        f"try_divide(n_searches, lag(n_searches, 7) OVER ({window_spec})) AS week_ratio",
        f"sum(n_searches) OVER ({window_spec}) AS n_to_date",
    )


def demand_spikes(
    spark: SparkSession,
    folder: str,
    min_searches: int = 10,
    factor: float = 2,
    baseline_days: int = 28,
) -> DataFrame:
    """Detect spikes in each country's daily searches, such as those caused by a campaign or a crawler.

    A spike has at least ``min_searches`` searches and exceeds ``factor`` times the ``baseline``, the median of the
    preceding ``baseline_days`` days. Days without that much history are skipped.
    """
    baseline_window = (
        Window.partitionBy("country")
        .orderBy("search_day")
        .rowsBetween(-baseline_days, -1)
    )
    lower_mid = (baseline_days - 1) // 2
    upper_mid = baseline_days // 2
    return (
        inputs.fill_missing_days(inputs.read_daily_searches(spark, folder))
        .withColumn(
            "recent", F.sort_array(F.collect_list("n_searches").over(baseline_window))
        )
        .filter(f"array_size(recent) = {baseline_days}")
        .withColumn(
            "baseline",
            F.expr(f"(get(recent, {lower_mid}) + get(recent, {upper_mid})) / 2"),
        )
        .filter(f"n_searches >= {min_searches} AND n_searches > {factor} * baseline")
        .drop("recent")
    )


def top_areas_per_country(
    spark: SparkSession, folder: str, n_top: int = 10
) -> DataFrame:
    """Return the ``n_top`` areas by clean search count per country and listing type (sale or rent).

    Searches for an area's descendants are not counted, and ties are broken by the smallest id. Spark applies the rank
    limit within each task first, which avoids a full sort per country.
    """
    searches = inputs.searches(spark, folder, "listingtype").filter(is_sale_or_rent())
    counts = (
        searches.selectExpr("listingtype", "explode(array_distinct(areaids)) AS areaid")
        .groupBy("areaid", "listingtype")
        .agg(F.count("*").alias("n_searches"))
    )
    rank_window = Window.partitionBy("country", "listingtype").orderBy(
        F.desc("n_searches"), "areaid"
    )
    return (
        add_place(
            counts,
            inputs.read_places(spark, folder, with_names=True),
            "name AS area_name",
            "country",
        )
        .filter("country IS NOT NULL")
        .withColumn("area_rank", F.row_number().over(rank_window))
        .filter(f"area_rank <= {n_top}")
        .select(
            "country", "listingtype", "area_rank", "areaid", "area_name", "n_searches"
        )
    )


def trending_municipalities(
    spark: SparkSession, folder: str, n_top: int = 5
) -> DataFrame:
    """Return the ``n_top`` municipalities per country and month by month-over-month gain in dated clean searches.

    ``n_searches`` is compared with ``n_previous``, the previous month's count, so the log's first month is excluded.
    Only positive gains are returned, and ties are broken by the smallest id.
    """
    monthly_counts = store(
        inputs.read_searches_by_municipality(
            spark, folder, search_month().alias("search_month")
        )
        .groupBy("country", "municipality_id", "search_month")
        .agg(F.count("search_month").alias("n_searches"))
        .filter("n_searches > 0"),
        first_month=F.unix_date(F.min("search_month")),
    )
    month_index = F.expr("year(search_month) * 12 + month(search_month)")
    prev_month_window = (
        Window.partitionBy("municipality_id").orderBy(month_index).rangeBetween(-1, -1)
    )
    gain = F.expr("n_searches - n_previous")
    rank_window = Window.partitionBy("country", "search_month").orderBy(
        gain.desc(), "municipality_id"
    )
    return (
        monthly_counts.rows.withColumn(
            "n_previous",
            F.coalesce(F.sum("n_searches").over(prev_month_window), F.lit(0)),
        )
        .filter(F.unix_date("search_month") > monthly_counts.measures["first_month"])
        .filter(gain > 0)
        .withColumn("gain_rank", F.row_number().over(rank_window))
        .filter(f"gain_rank <= {n_top}")
        .select(
            "country",
            "search_month",
            "gain_rank",
            "municipality_id",
            "n_searches",
            "n_previous",
        )
    )


def subtree_demand_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up demand to every rooted place in the hierarchy, including places with no searches.

    ``n_direct`` counts clean searches for the place itself, and ``n_subtree`` those for the place or any descendant.
    Searches are pre-aggregated by area set, so each distinct set is rolled up only once.
    """
    places = traverse_ancestors(
        tables.geography(spark, folder),
        keep=["name", "kind"],
        path=collect_path("geographyid"),
    )
    demand = (
        add_place(
            explode_areas(inputs.read_area_sets(spark, folder)),
            places,
            "if(status = 'ok', path, NULL) AS path",
        )
        .selectExpr("set_id", "n_searches", "areaid", "explode(path) AS geographyid")
        .groupBy("set_id", "n_searches", "geographyid")
        .agg(F.expr("max(areaid = geographyid) AS is_direct"))
        .groupBy("geographyid")
        .agg(
            F.expr("sum(if(is_direct, n_searches, 0)) AS n_direct"),
            F.expr("sum(n_searches) AS n_subtree"),
        )
    )
    return (
        places.rooted.select("geographyid", "name", "kind")
        .join(demand, "geographyid", "left")
        .fillna(0, ["n_direct", "n_subtree"])
    )


def _aggregate_demand_by_area(
    enriched: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Count rows (``n_rows``) and distinct searches (``n_naming``) by country, ``keys`` and area.

    ``n_first`` attributes each search to its first area in each country, so unlike a distinct count it is additive.
    """
    search_window = Window.partitionBy("search_id", "country").orderBy("areaid")
    return (
        enriched.withColumns(
            {
                "place": F.row_number().over(search_window),
                "previous": F.lag("areaid").over(search_window),
            }
        )
        .groupBy("country", *keys, "areaid")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(NOT areaid <=> previous) AS n_naming"),
            F.expr("count_if(place = 1) AS n_first"),
            *extra_aggs,
        )
    )


def _demand_totals() -> list[Column]:
    return [
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_first").alias("n_searches"),
        F.count("areaid").alias("n_areas"),
    ]
