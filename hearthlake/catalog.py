"""Registry of the reports, models and table jobs that can be run by name on the portal's tables or on a lake."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame

from hearthlake.errors import SetupError
from hearthlake.models import budget, classifiers, forecast, recommend, segments
from hearthlake.plans import geography as geography_jobs
from hearthlake.plans import validation
from hearthlake.reports import (
    demand,
    estimates,
    geography,
    networks,
    quality,
    searches,
    visitors,
    wishes,
)

# A report takes a SparkSession, the input directory, and settings that all have defaults.
Report = Callable[..., DataFrame]

REPORTS: dict[str, Report] = {
    report.__name__: report
    for report in (
        geography_jobs.coerce_geography_ids,
        geography_jobs.geography_dump_countries,
        geography_jobs.geography_upsert,
        geography_jobs.geography_history,
        validation.validate_search_records,
        searches.deduplicate_searches,
        searches.filter_private_traffic,
        searches.clean_records,
        searches.fill_search_bounds,
        searches.enrich_country,
        searches.enrich_keeping_all_searches,
        searches.enrich_all_levels,
        searches.enrich_as_of_search_time,
        searches.search_covering_area,
        geography.geography_countries,
        geography.geography_paths,
        geography.geography_ancestor_closure,
        geography.geography_defects,
        geography.geography_change_impact,
        quality.search_field_profile,
        quality.raw_log_health,
        quality.log_schema_drift,
        quality.duplicate_search_report,
        quality.unresolved_area_report,
        quality.broker_traffic_share,
        quality.late_arrival_report,
        quality.fill_impact_report,
        demand.country_demand_summary,
        demand.lake_daily_demand,
        demand.demand_cube,
        demand.daily_demand_trend,
        demand.demand_spikes,
        demand.top_areas_per_country,
        demand.trending_municipalities,
        demand.subtree_demand_rollup,
        wishes.budget_percentiles,
        wishes.price_size_demand_grid,
        wishes.price_to_rent_by_municipality,
        wishes.amenity_demand,
        wishes.amenity_bundles,
        visitors.detect_crawlers,
        visitors.unmarked_broker_records,
        visitors.cross_country_interest,
        visitors.search_sessions,
        visitors.search_refinements,
        visitors.visitor_retention,
        networks.cosearched_area_pairs,
        networks.area_market_clusters,
        networks.similar_area_audiences,
        networks.area_flow_rank,
        networks.broker_networks,
        estimates.approx_visitor_reach,
        estimates.approx_area_budget_quantiles,
        estimates.approx_frequent_searches,
        estimates.sample_searches_by_country,
        segments.segment_visitors,
        classifiers.infer_listing_type,
        classifiers.score_broker_likeness,
        budget.estimate_missing_budget,
        recommend.recommend_areas,
        forecast.forecast_country_demand,
    )
}

# Reports that can run on a lake alone, without the portal's tables.
LAKE_REPORTS = (
    "lake_daily_demand",
    "country_demand_summary",
    "demand_cube",
    "daily_demand_trend",
    "demand_spikes",
    "top_areas_per_country",
    "cosearched_area_pairs",
    "area_market_clusters",
)

# String parsers, keyed by the setting's type annotation.
_SETTING_PARSERS = {
    bool: lambda text: {"true": True, "false": False}[text.lower()],
    int: int,
    float: float,
    Fraction: Fraction,
    date: date.fromisoformat,
    str | None: str,
}


def describe_report(name: str) -> str:
    """Return a report's help text: its name, its settings with their defaults, and its docstring."""
    settings = " ".join(
        f"{setting.name}={setting.default}"
        for setting in _get_optional_params(name).values()
    )
    return f"{name} {settings}\n\n{inspect.getdoc(REPORTS[name])}\n"


def parse_settings(name: str, assignments: Iterable[str]) -> dict[str, Any]:
    """Parse assignments such as ``min_days=30`` into keyword arguments for a report."""
    params, kwargs = _get_optional_params(name), {}
    for assignment in assignments:
        key, _, raw_value = assignment.partition("=")
        if key not in params:
            raise SetupError(
                f"{name} has no setting {key}; it has {', '.join(params) or 'none'}"
            )
        parse = _SETTING_PARSERS[params[key].annotation]
        try:
            kwargs[key] = parse(raw_value)
        except (KeyError, ValueError):
            raise SetupError(f"{raw_value!r} is no value for {key}") from None
    return kwargs


def _get_optional_params(name: str) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(REPORTS[name], eval_str=True).parameters
    return {
        key: parameter
        for key, parameter in parameters.items()
        if parameter.default is not parameter.empty
    }
