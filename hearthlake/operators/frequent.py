"""Find heavy hitters with fixed-size sketches (Misra and Gries, "Finding Repeated Elements", 1982).

Exact counting shuffles every distinct row, although only a few hundred can be frequent. Each task keeps a fixed
number of counters instead, and only those are shuffled.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthlake.scratch import store


def find_frequent_rows(
    df: DataFrame, min_support: float, max_error: float
) -> DataFrame:
    """Return the distinct rows that make up at least ``min_support`` of all rows, each with a count ``estimate``.

    Estimates never overcount, and undercount by at most ``max_error`` times the total row count. Rows within that
    error of the threshold may also be returned.
    """
    keys = df.columns
    capacity = math.ceil(1 / max_error)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters, n_seen = None, 0
        for batch in batches:
            n_seen += batch.num_rows
            rows = pa.table(batch).append_column(
                "estimate", pa.repeat(1, batch.num_rows)
            )
            merged = (
                rows
                if counters is None
                else pa.concat_tables([counters, rows], promote_options="default")
            )
            counters = merged.group_by(keys, use_threads=False).aggregate(
                [("estimate", "sum")]
            )
            counters = counters.select([*keys, "estimate_sum"]).rename_columns(
                [*keys, "estimate"]
            )
            if counters.num_rows > capacity:
                top = counters.take(
                    pc.select_k_unstable(
                        counters, capacity + 1, [("estimate", "descending")]
                    )
                )
                counters = top.set_column(
                    len(keys),
                    "estimate",
                    pc.subtract(top["estimate"], pc.min(top["estimate"])),
                )
        if n_seen:
            n_seen_col = pa.array([n_seen] + [0] * (counters.num_rows - 1))
            yield from counters.append_column("n_seen", n_seen_col).to_batches()

    schema = (
        StructType(list(df.schema.toNullable()))
        .add("estimate", "long")
        .add("n_seen", "long")
    )
    totals = (
        df.mapInArrow(sketch_partition, schema)
        .groupBy(*keys)
        .agg(*(F.sum(c).alias(c) for c in ("estimate", "n_seen")))
    )
    sketch = store(totals, n_all=F.sum("n_seen"))
    threshold = (min_support - max_error) * (sketch.measures["n_all"] or 0)
    return sketch.rows.filter(F.col("estimate") >= threshold).drop("n_seen")
