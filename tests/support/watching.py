"""Test spies that capture a job's physical plans and intermediate row counts."""

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests.support.plans import plan_text


def capture_write_plans(monkeypatch):
    """Return a list that accumulates the physical plan of every subsequent Parquet write."""
    original_write = DataFrameWriter.parquet
    plans = []

    def write_spy(writer, *args, **kwargs):
        plans.append(plan_text(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return plans


def capture_executed_plans(monkeypatch):
    """Like ``capture_write_plans``, but also capture plans for ``count`` and ``collect`` actions."""
    plans = capture_write_plans(monkeypatch)

    def wrap_action(action):
        def spy(df):
            plans.append(plan_text(df))
            return action(df)

        return spy

    for name in ("count", "collect"):
        monkeypatch.setattr(DataFrame, name, wrap_action(getattr(DataFrame, name)))
    return plans


def count_scans(plans, path):
    """Count the scans of a file or directory across the plans."""
    return sum(
        "FileScan" in line and f"{path}]" in line
        for plan in plans
        for line in plan.splitlines()
    )


def capture_input_row_counts(monkeypatch, module, function_name):
    """Return a list that accumulates the row count of a function's first argument on each call."""
    original = getattr(module, function_name)
    counts = []

    def spy(df, *args):
        counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(module, function_name, spy)
    return counts
