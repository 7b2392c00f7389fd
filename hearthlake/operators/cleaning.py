"""Remove duplicate, empty and broker rows from the search log.

There are two deduplication keys. A *record* is one event at the collector, identified by ``record_id``, and may be
delivered more than once. A *search* is one combination of the search fields, regardless of who made it or how
often. Both are deduplicated by aggregation, so duplicates are combined map-side before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.functions.ids import list_length
from hearthlake.schema import BROKER_FIELDS, LISTING_TYPES, SEARCH_FIELDS


def is_broker_search() -> Column:
    """Whether the search was made by a single broker."""
    return F.col("brokerid").isNotNull()


def is_broker_group_search() -> Column:
    """Whether the search was made by a group of brokers."""
    return list_length("brokerids") > 0


def is_broker_traffic() -> Column:
    """Whether the search was made by either a single broker or a group of brokers."""
    return is_broker_search() | is_broker_group_search()


def is_sale_or_rent() -> Column:
    """Whether the listing type is exactly one of the two known ones; null if it is missing."""
    return F.col("listingtype").isin(*LISTING_TYPES)


def is_empty() -> Column:
    """Whether all search fields are null. An empty array is not null."""
    return F.expr(" AND ".join(f"{field} IS NULL" for field in SEARCH_FIELDS))


def drop_empty(log: DataFrame) -> DataFrame:
    """Remove rows whose search fields are all null."""
    return log.filter(~is_empty())


def drop_brokers(log: DataFrame) -> DataFrame:
    """Remove rows made by a broker or a group of brokers."""
    return log.filter(~is_broker_traffic())


def filter_private(log: DataFrame) -> DataFrame:
    """Remove empty and broker rows, without deduplicating."""
    return drop_empty(drop_brokers(log))


def distinct_searches(log: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per search, with ``aggregates`` over its duplicates. Nulls are equal and array order matters."""
    if aggregates:
        return log.groupBy(*SEARCH_FIELDS).agg(*aggregates)
    return log.selectExpr(*SEARCH_FIELDS).distinct()


def private_searches(log: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the distinct non-empty, non-broker searches, keeping all search fields."""
    return distinct_searches(filter_private(log), *aggregates)


def clean_searches(log: DataFrame, *aggregates: Column) -> DataFrame:
    """Return ``private_searches`` without the broker fields. Searches that differ only in those are not merged."""
    return private_searches(log, *aggregates).drop(*BROKER_FIELDS)


def search_id() -> Column:
    """Return an aggregate that identifies a search by its minimum ``record_id``, which is stable across retries."""
    return F.expr("min(record_id) AS search_id")


def records(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per record, with its id and the given columns. Rows with the same id are exact duplicates."""
    return log.select("record_id", *columns).distinct()


def private_records(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the deduplicated non-broker records."""
    return records(drop_brokers(log), *columns)


def visitor_rows(log: DataFrame) -> DataFrame:
    """Return the non-broker rows that have a ``user_id``, including duplicate deliveries."""
    return drop_brokers(log).filter("user_id IS NOT NULL")


def visitor_records(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the deduplicated non-broker records of identified visitors, with ``user_id``."""
    return records(visitor_rows(log), "user_id", *columns)
