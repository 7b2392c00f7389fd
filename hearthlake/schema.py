"""Explicit schemas for the search fields and all tables. Schema inference is never used."""

from collections.abc import Iterable

# Search field types, keyed by field name in the portal's logs.
LOG_KEY_TYPES = {
    "date": "string",
    "priceLow": "bigint",
    "priceHigh": "bigint",
    "areaIDs": "array<bigint>",
    "category": "string",
    "listingType": "string",
    "livingAreaLow": "bigint",
    "livingAreaHigh": "bigint",
    "newDevelopment": "boolean",
    "garage": "boolean",
    "balcony": "boolean",
    "secureDoor": "boolean",
    "alarm": "boolean",
    "fireplace": "boolean",
    "elevator": "boolean",
    "garden": "boolean",
    "roomsLow": "bigint",
    "roomsHigh": "bigint",
    "petsAllowed": "boolean",
    "brokerID": "bigint",
    "brokerIDs": "array<bigint>",
}

# Column names are the lowercased log keys.
FIELD_TYPES = {key.lower(): data_type for key, data_type in LOG_KEY_TYPES.items()}

SEARCH_FIELDS = tuple(FIELD_TYPES)
BROKER_FIELDS = ("brokerid", "brokerids")
CLEAN_FIELDS = tuple(field for field in SEARCH_FIELDS if field not in BROKER_FIELDS)
AMENITIES = tuple(field for field in SEARCH_FIELDS if FIELD_TYPES[field] == "boolean")
BOUNDS = tuple(field for field in CLEAN_FIELDS if FIELD_TYPES[field] == "bigint")
LISTING_TYPES = ("sale", "rent")
CATEGORIES = ("residential", "commercial", "land", "parking")


def build_ddl(fields: Iterable[str]) -> str:
    """Return a DDL schema string for the given search fields."""
    return ", ".join(f"{field} {FIELD_TYPES[field]}" for field in fields)


LOG_SCHEMA = ", ".join(f"{key} {data_type}" for key, data_type in LOG_KEY_TYPES.items())
SEARCH_SCHEMA = build_ddl(SEARCH_FIELDS)
CLEAN_SCHEMA = build_ddl(CLEAN_FIELDS)
ENRICHED_SCHEMA = (
    build_ddl(field for field in CLEAN_FIELDS if field != "areaids")
    + ", areaid bigint, country string"
)
LINES_SCHEMA = "line_id bigint, source_file string, line string"
GEOGRAPHY_SCHEMA = "geographyid bigint, parentid bigint, name string, kind string"

TABLE_SCHEMAS = {
    "search_log": f"record_id bigint, received_at timestamp, user_id bigint, {SEARCH_SCHEMA}",
    "raw_log_lines": LINES_SCHEMA,
    "json_log_lines": LINES_SCHEMA,
    "geography": GEOGRAPHY_SCHEMA,
    "geography_dump": "geographyid string, parentid string, name string",
    "geography_changes": f"change_id bigint, changed_at timestamp, change_type string, {GEOGRAPHY_SCHEMA}",
}
