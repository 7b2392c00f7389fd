"""Reference queries, in DuckDB SQL, that define the expected output of a report or job.

Each query lives in a ``sql`` folder next to the code it describes. The queries are written for clarity rather than
scale, and the tests compare the Spark results against them.
"""

from importlib.resources import files
from types import ModuleType


def load_statement(package: ModuleType, name: str) -> str:
    """Load ``sql/<name>.sql`` from a package and prepend the shared views it may reference."""
    views = files(__name__).joinpath("shared_views.sql").read_text(encoding="utf-8")
    body = files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    return f"{views}SELECT * FROM (\n{body})"
