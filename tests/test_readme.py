"""Test that the README stays in sync with the code."""

import re
import sqlite3
from contextlib import closing
from pathlib import Path

from hearthlake.catalog import REPORTS
from tests.support.made_up import write_log_files
from tests.support.spark import rows_of

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_readme_lists_every_report():
    assert [name for name in REPORTS if f"`{name}`" not in README] == []


def test_readme_example_runs(spark, tmp_path):
    log_dir = write_log_files(
        tmp_path / "logs", data1=['{"areaIDs": [1], "listingType": "rent"}'] * 2
    )
    with closing(sqlite3.connect(tmp_path / "geography.sqlite")) as connection:
        connection.execute(
            "CREATE TABLE geography AS SELECT 1 AS geographyid, 0 AS parentid, 'Velmora' AS name"
        )
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    example = example.replace("logs/json", log_dir).replace(
        "geography.sqlite", str(tmp_path / "geography.sqlite")
    )

    namespace = {"spark": spark}
    exec(example, namespace)
    assert rows_of(namespace["enriched"].select("country", "pricelow")) == [
        ("Velmora", 9)
    ]
