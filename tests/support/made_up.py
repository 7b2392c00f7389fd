"""Synthetic tables and log files for tests. All data is fictional, and malformed lines are intentional."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from hearthlake.schema import AMENITIES, LOG_KEY_TYPES, TABLE_SCHEMAS

LOWEST, HIGHEST = -(2**63), 2**63 - 1
NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
}

EDGE_CASE_LITERALS = [
    "{}",
    "{'a': True, 'b': False, 'c': None, 'd': [None, True]}",
    "{'category': 'True or None', 'isNone': 'False', 'x': ': True'}",
    "{'category': \"owner's\", 'k': 'say \"hi\"', 'l': 'it\\'s'}",
    r"{'category': 'caf\xe9\t\/\n\\', 'k': 'a\/b'}",
    "{'category': 'σπίτι 🏡', 'k': '\x7f', 'tab': 'a\tb'}",
    "{'priceLow': 1, 'page': 2, 'priceLow': 3}",
    "{'priceLow': 'x', 'priceLow': 3}",
    "{'k': 'a', ': x': 1, ': x': 2}",
    r"{'a\\': 'b\\', 'c': '\\n\n\\True', 'a\\': 1}",
    "{'map': {'zoom': 1, 'zoom': 2}, 'zoom': 3}",
    "{'map': {'priceLow': 'nested'}, 'k': '}{'}",
    "{'areaIDs': (1, None, 2,), 'priceLow': 0x10, 'priceHigh': 1_000, 'roomsLow': +1,}",
    "{'category': u'a' 'b' r'\\c'}  # replayed",
    "  {'garage': True} ",
    "{'a': 1., 'b': 1.50, 'c': 1.5e3, 'd': 1e22, 'e': 0.00001, 'f': -0.0, 'g': -0, 'h': 1.05}",
    "{'priceLow': 9223372036854775807, 'priceHigh': -9223372036854775808}",
    "{'priceLow': 9223372036854775808}",
    "{'priceLow': 5.0}",
    "{'priceLow': '5'}",
    "{'priceLow': True}",
    "{'garage': 1}",
    "{'date': 20240101}",
    "{'areaIDs': 7}",
    "{'areaIDs': [1, '2']}",
    "{'PRICELOW': 'another key'}",
    "",
    "   ",
    "{'date': '2024-01",
    '{"garage": true}',
    "{'radius': nan}",
    "{'radius': 1e999}",
    "{'page': 007}",
    "{'a': 1} 200 OK",
    "{'a': 1}{'b': 2}",
    "{'a': 1}, ",
    "[1, 2]",
    "word",
    "{'tags': {1, 2}}",
    "{'trace': b'ab'}",
    "{'tags': [1 2]}",
    "{[1]: 2}",
    "{'a': dict(b=1)}",
    "{'a': " + "[" * 500 + "]" * 500 + "}",
]

EDGE_CASE_JSON = [
    "{}",
    ' {"category": "padded"} ',
    '{"category":"tight","areaIDs":[1,null,2]}',
    '{"category": "5", "listingType": "true", "date": "[1]"}',
    '{"category": "", "listingType": "s", "date": "\\"q\\" \\\\ \\/ \\u00e9 \\ud83c\\udfe1 é"}',
    '{"\\u0063ategory": "escaped key", "Category": 5, "": null}',
    '{"map": {"priceLow": "nested", "a": 1, "a": 2}, "keywords": "}{", "priceLow": 1}',
    '{"priceLow": "x", "priceLow": 3}',
    '{"priceLow": 3, "priceLow": "x"}',
    '{"priceLow": 3, "priceLow": null}',
    '{"category": {"a": 1}, "category": "last"}',
    '{"priceLow": 9223372036854775807, "priceHigh": -9223372036854775808, "roomsLow": -0}',
    '{"page": 123456789012345678901234567890123456789012345, "radius": 1e999, "zoom": 5.0}',
    '{"_corrupt": "a key like any other", "closed": 1}',
    '{"priceLow": 9223372036854775808}',
    '{"priceLow": 5.0}',
    '{"priceLow": 1e3}',
    '{"priceLow": "5"}',
    '{"priceLow": ""}',
    '{"priceLow": true}',
    '{"garage": 1}',
    '{"garage": "true"}',
    '{"date": 20240101}',
    '{"date": 1.5e300}',
    '{"date": 1e999}',
    '{"category": false}',
    '{"category": ["land"]}',
    '{"areaIDs": 7}',
    '{"areaIDs": "[7]"}',
    '{"areaIDs": {}}',
    '{"areaIDs": [1, "2"]}',
    '{"areaIDs": [1, 2.0]}',
    '{"areaIDs": [[1]], "priceLow": 2}',
    '{"brokerIDs": [99999999999999999999]}',
    "",
    "   ",
    "\t",
    '{"date": "2024-01',
    "{'garage': True}",
    "{'page': 1}",
    '{"radius": NaN}',
    '{"page": 01}',
    '{"page": 1,}',
    '{"page": 1} 200 OK',
    '{"page": 1}}',
    '{"page": 1}{"page": 2}',
    '{"page": 1}, {"page": 2}',
    '{"page": 1},{"closed":1}]',
    '[{"page": 1}]',
    "null",
    '"text"',
]


def write_tables(data_dir, **rows):
    """Write all portal tables to Parquet from lists of dicts. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        fields = (column.split() for column in schema.split(", "))
        arrow_schema = pa.schema(
            (column, _ARROW_TYPES[data_type]) for column, data_type in fields
        )
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), arrow_schema),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def write_log_files(log_dir, **lines):
    """Write one plain text file per keyword argument."""
    log_dir.mkdir(exist_ok=True)
    for name, file_lines in lines.items():
        (log_dir / name).write_text(
            "".join(f"{line}\n" for line in file_lines), encoding="utf-8"
        )
    return str(log_dir)


def make_df(spark, table_name, rows):
    """Create a DataFrame with the given table's schema from dicts, which may omit columns."""
    return spark.createDataFrame(rows, TABLE_SCHEMAS[table_name])


def make_log_rows(*searches):
    """Build log rows with sequential record IDs from dicts of search fields."""
    return [
        {"record_id": record_id, "received_at": NEW_YEAR} | search
        for record_id, search in enumerate(searches)
    ]


def make_place(geographyid, parentid, name=None, kind=None):
    return {
        "geographyid": geographyid,
        "parentid": parentid,
        "name": name,
        "kind": kind,
    }


def change(change_id, day, change_type, geographyid, parentid=None, name=None):
    metadata = {
        "change_id": change_id,
        "changed_at": NEW_YEAR + timedelta(days=day),
        "change_type": change_type,
    }
    return metadata | make_place(geographyid, parentid, name)


def awkward_tables(seed):
    """Generate rows for all tables, using small value ranges so that ties and duplicates are common."""
    rng = random.Random(seed)
    geography = _generate_geography(rng)
    place_ids = [row["geographyid"] for row in geography]
    log_rows = _generate_log(rng, place_ids)
    entries = [
        {key: row[key.lower()] for key in LOG_KEY_TYPES if key.lower() in row}
        for row in log_rows[:300]
    ]
    return {
        "geography": geography,
        "geography_dump": _generate_export(rng, geography),
        "geography_changes": _generate_changes(rng, place_ids),
        "search_log": log_rows,
        "raw_log_lines": _make_line_rows(
            rng, [*map(repr, entries), *EDGE_CASE_LITERALS * 2]
        ),
        "json_log_lines": _make_line_rows(
            rng, [*map(json.dumps, entries), *EDGE_CASE_JSON * 2]
        ),
    }


def _generate_geography(rng):
    countries = ["Dorvessa", "Dorvessa", "Urnest/Halvo", "08", " 100% Ω=x ", "", None]
    rows = [
        make_place(place_id, 0, name, "country")
        for place_id, name in enumerate(countries, 1)
    ]
    kinds = ["region", "municipality", "municipality", "Municipality", "street", None]
    for place_id in [*range(8, 40), 0, -5, HIGHEST, LOWEST]:
        parent_id = rng.choice(
            [row["geographyid"] for row in rows if row["geographyid"]]
        )
        rows.append(
            make_place(
                place_id,
                parent_id,
                rng.choice([f"place {place_id}", "", None]),
                rng.choice(kinds),
            )
        )
    chain = [
        (place_id, place_id - 1 if place_id > 100 else 9)
        for place_id in range(100, 170)
    ]
    cycles = [
        (200, 200),
        (201, 202),
        (202, 201),
        *((210 + i, 210 + (i + 1) % 21) for i in range(21)),
    ]
    orphans = [(300, None), (301, 300), (302, 999), (303, 999), (304, 303)]
    cycle_descendants = [(50, 215), (51, 50), (52, 200)]
    return rows + [
        make_place(*edge, "far", "municipality")
        for edge in chain + cycles + orphans + cycle_descendants
    ]


def _generate_export(rng, geography):
    def format_dirty_id(value):
        templates = ["{}"] * 12 + [
            " {} ",
            "{}.0",
            "{}.",
            "+{}",
            "00{}",
            "{}.5",
            "x{}",
            "{}\n",
            "9{}" + "0" * 19,
            "",
        ]
        return (
            None
            if value is None or rng.random() < 0.01
            else rng.choice(templates).format(value)
        )

    def make_row(place, dirty_rate):
        format_id = (
            format_dirty_id
            if rng.random() < dirty_rate
            else lambda value: None if value is None else str(value)
        )
        return make_place(
            format_id(place["geographyid"]), format_id(place["parentid"]), place["name"]
        )

    return [make_row(place, 0.2) for place in geography] + [
        make_row(place, 1) for place in rng.sample(geography, 25)
    ]


def _generate_changes(rng, place_ids):
    rows = []
    parent_ids = [0, 0, 1, 2, 3, 8, 9, 12, 20, 999, None]
    for change_id in rng.sample(range(1000), 200):
        place_id = rng.choice(
            [1, 8, 9] if rng.random() < 0.6 else [*place_ids[:44], 777]
        )
        change_type = rng.choice(
            ["insert", "update", "update", "update", "DELETE", "delete"]
        )
        payload = (
            []
            if change_type == "delete"
            else [rng.choice(parent_ids), f"v{change_id % 4}"]
        )
        rows.append(
            change(change_id, rng.randrange(100), change_type, place_id, *payload)
        )
    return rows + rng.sample(rows, 20)


def _generate_log(rng, place_ids):
    def choose_nullable(*values):
        return rng.choice([None, *values])

    def generate_area_ids():
        pool = rng.choice(
            [
                [8, 9, 10],
                [11, 12],
                [12, 13, 14],
                [*place_ids[:44], None, 777],
                place_ids,
            ]
        )
        return choose_nullable(
            [], *(rng.choices(pool, k=length) for length in (1, 1, 2, 2, 3, 3, 5))
        )

    def generate_search(event_time):
        text = f"{event_time:%Y-%m-%d %H:%M:%S}"
        invalid_dates = [
            "",
            text + " ",
            text + "\n",
            text[:10],
            "2024-02-30 10:00:00",
            "2024-01-01 24:00:00",
        ]
        return {
            "date": rng.choice([text] * 40 + [None, *invalid_dates]),
            "areaids": (
                generate_area_ids()
                if rng.random() < 0.99
                else rng.sample(place_ids, 60)
            ),
            "listingtype": choose_nullable("Sale", "", *["sale", "rent"] * 6),
            "category": choose_nullable("", "land", *["residential"] * 5),
            "pricelow": choose_nullable(
                None, None, -1, 0, 200, 201, 50_000, LOWEST, HIGHEST
            ),
            "pricehigh": choose_nullable(
                0, -1, 199, 4000, 150_000, HIGHEST, *rng.sample(range(1, 10**6), 6)
            ),
            "livingarealow": choose_nullable(0, 25, 26, 70, 251),
            "livingareahigh": choose_nullable(None, 24, 75, LOWEST, HIGHEST),
            "roomslow": choose_nullable(1, 3),
            "roomshigh": choose_nullable(2),
            "brokerid": rng.choice([None] * 60 + [0, 1, rng.randrange(60)]),
            "brokerids": rng.choice(
                [None, []] * 20 + [[None], [rng.randrange(60), rng.randrange(60), None]]
            ),
            **{flag: choose_nullable(True, False) for flag in AMENITIES},
        }

    rows, event_time = [], NEW_YEAR
    for record_id in rng.sample(range(-1000, 4000), 1500):
        if rng.random() < 0.12:
            event_time = NEW_YEAR + timedelta(
                days=rng.choice([rng.randrange(121)] * 5 + [70])
            )
        event_time += timedelta(seconds=rng.choice([0, 0, 0, 1, 900, 1800, 1801]))
        fields = rng.choice([generate_search(event_time)] * 20 + [{}, *rows[-3:]])
        delay = timedelta(
            seconds=rng.choice([-1, 0, 0, 0.999999, 3600, 3601, 86400, 86401])
        )
        user_id = rng.choice(
            [
                1,
                1,
                1,
                1,
                None,
                0,
                rng.randrange(8),
                rng.randrange(40),
                rng.randrange(40),
            ]
        )
        rows.append(
            fields
            | {
                "record_id": record_id,
                "received_at": event_time + delay,
                "user_id": user_id,
            }
        )
    rows += rng.choices(rows, k=100) + [rows[0]] * 100
    rng.shuffle(rows)
    return rows


def _make_line_rows(rng, lines):
    return [
        {
            "line_id": line_id,
            "source_file": rng.choice(["data1", "data1", "data2", "data10"]),
            "line": line,
        }
        for line_id, line in enumerate(lines)
    ]
