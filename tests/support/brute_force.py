"""Brute-force Python reference implementations of the jobs, for results that cannot be expressed in SQL."""

import ast
import json
import warnings
from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise

import pyarrow.parquet as pq

from hearthlake.schema import CLEAN_FIELDS, LOG_KEY_TYPES, SEARCH_FIELDS

JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "float",
    str: "string",
    list: "array",
}


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def log_records(data_dir):
    return list(
        {row["record_id"]: row for row in table(data_dir, "search_log")}.values()
    )


def is_broker_search(row):
    return row["brokerid"] is not None or bool(row["brokerids"])


def visitor_records(data_dir):
    return [
        row
        for row in log_records(data_dir)
        if row["user_id"] is not None and not is_broker_search(row)
    ]


def literal_to_json(line):
    try:
        with warnings.catch_warnings(action="ignore"):
            value = ast.literal_eval(line)
        return json.dumps(value, allow_nan=False) if isinstance(value, dict) else None
    except Exception:
        return None


def parse_json_object(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def matches_type(value, data_type):
    if value is None:
        return True
    if data_type == "array<bigint>":
        return type(value) is list and all(
            matches_type(element, "bigint") for element in value
        )
    if data_type == "bigint":
        return type(value) is int and -(2**63) <= value < 2**63
    return type(value) is {"string": str, "boolean": bool}[data_type]


def record(json_line):
    """Parse the search fields from a JSON line, or return ``None`` if it is not a valid record."""
    value = parse_json_object(json_line)
    if value is None or not all(
        matches_type(value.get(key), data_type)
        for key, data_type in LOG_KEY_TYPES.items()
    ):
        return None
    return {key.lower(): value.get(key) for key in LOG_KEY_TYPES}


def private_searches(records):
    distinct = {
        repr([row.get(field) for field in SEARCH_FIELDS]): row
        for row in records
        if row is not None
    }
    searches = (
        {field: row.get(field) for field in SEARCH_FIELDS} for row in distinct.values()
    )
    return [
        row
        for row in searches
        if not is_broker_search(row)
        and any(value is not None for value in row.values())
    ]


def clean_data(records):
    price_defaults = {
        "sale": {"pricelow": 998, "pricehigh": 99999999},
        "rent": {"pricelow": 9, "pricehigh": 999999},
    }
    rows = []
    for search in private_searches(records):
        defaults = {
            "livingarealow": 3,
            "livingareahigh": 99999999,
        } | price_defaults.get(search["listingtype"], {})
        rows.append(
            {
                field: defaults.get(field) if search[field] is None else search[field]
                for field in CLEAN_FIELDS
            }
        )
    return rows


def countries(geography):
    """Map each place ID to the name of its root, omitting places that have no root."""
    places = {row["geographyid"]: row for row in geography}
    country_by_id = {}
    for place_id, row in places.items():
        visited = set()
        while row and row["parentid"] != 0 and row["geographyid"] not in visited:
            visited.add(row["geographyid"])
            row = places.get(row["parentid"])
        if row and row["parentid"] == 0:
            country_by_id[place_id] = row["name"]
    return country_by_id


def enriched(records, geography):
    country_by_id = countries(geography)
    return [
        (
            *(value for field, value in row.items() if field != "areaids"),
            area_id,
            country_by_id.get(area_id) or None,
        )
        for row in clean_data(records)
        for area_id in row["areaids"] or []
    ]


def schema_drift(lines):
    objects = [(row["source_file"], parse_json_object(row["line"])) for row in lines]
    file_totals = Counter(file for file, value in objects if value is not None)
    counts = Counter(
        (file, key, JSON_TYPES.get(type(item), "object"))
        for file, value in objects
        for key, item in (value or {}).items()
    )
    return [
        (file, key, json_type, n, n / file_totals[file], key in LOG_KEY_TYPES)
        for (file, key, json_type), n in counts.items()
    ]


def parse_search_time(text):
    try:
        timestamp = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return timestamp if len(text) == 19 and str(timestamp) == text else None


def count_area_transitions(records):
    events_by_user = defaultdict(list)
    for row in records:
        if (
            parse_search_time(row["date"])
            and row["areaids"]
            and row["areaids"][0] is not None
        ):
            events_by_user[row["user_id"]].append(
                (parse_search_time(row["date"]), row["record_id"], row["areaids"][0])
            )
    return Counter(
        (source, target)
        for events in events_by_user.values()
        for (source_time, _, source), (target_time, _, target) in pairwise(
            sorted(events)
        )
        if source != target and (target_time - source_time).total_seconds() <= 1800
    )


def pagerank(weights, iterations=20, damping=0.85):
    in_weights, out_weights = Counter(), Counter()
    for (source, target), weight in weights.items():
        out_weights[source] += weight
        in_weights[target] += weight
    nodes = {*in_weights, *out_weights}
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        next_scores = {
            node: (1 - damping + damping * dangling_mass) / len(nodes) for node in nodes
        }
        for (source, target), weight in weights.items():
            next_scores[target] += (
                damping * scores[source] * weight / out_weights[source]
            )
        scores = next_scores
    return [(node, in_weights[node], out_weights[node], scores[node]) for node in nodes]
