"""Range partitioning of documents by id into shards of roughly equal byte size.

Unlike Spark's range partitioning, which samples rows, the boundaries are computed from exact running sums. They are
deterministic regardless of input partitioning, and long texts do not skew shard sizes.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.llm.documents import document_key, materialize, sanitize_text
from hearthlake.operators.ordered import add_running_sum

SHARD_BYTES = 32 << 20
# Every task holds the boundary list, at about 64 bytes per entry. A corpus that would exceed this gets larger shards.
MAX_SHARDS = 1 << 18
# Duplicates of a row are distributed by hash. Allow this many per shard so that no shard is left without one.
_MIN_COPIES = 64


@dataclass(frozen=True)
class Shards:
    """Shard assignments before the shuffle: columns ``doc``, ``text``, ``shard`` (less than ``count``) and ``follows``.

    ``follows`` is null except for a shard's first document, where it holds the shard of the preceding document. For the
    first document overall, it wraps around to the last shard.
    """

    rows: DataFrame
    count: int

    def shuffle(self, df: DataFrame) -> DataFrame:
        """Repartition to one task per shard.

        Use at least two partitions so that a single shard does not make Spark run all downstream steps in one task.
        """
        return df.repartitionById(max(self.count, 2), "shard")


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> Shards:
    """Assign each row a shard id that is non-decreasing in document order. Duplicate rows may span several shards."""
    size_bytes = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    doc_sizes = materialize(
        docs.groupBy(document_key()).agg(
            size_bytes.alias("size"), F.count("*").alias("n")
        ),
        total=F.sum("size"),
    )
    total_bytes = doc_sizes.measures["total"] or 1
    shard_bytes = max(shard_bytes, -(-total_bytes // MAX_SHARDS))
    n_shards = -(-total_bytes // shard_bytes)

    # A document belongs to the shard of its last byte. It is a boundary if it contains the first byte of any shard.
    n_shards_started = f"(running - size + {shard_bytes - 1}) div {shard_bytes}"
    boundaries_df = add_running_sum(
        doc_sizes.rows.withColumn("corpus", F.lit(0)), ["corpus"], ["doc"], "size"
    ).selectExpr(
        "doc",
        f"int((running - 1) div {shard_bytes}) AS shard",
        f"int(least(shard + 1 - {n_shards_started}, 1 + n div {_MIN_COPIES})) AS width",
    )
    boundary_list = boundaries_df.filter("width > 0").agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("borders")
    )
    boundary_list = materialize(boundary_list).rows.scalar()

    # Binary search for the last boundary at or before each row.
    df = docs.select(
        document_key(), sanitize_text().alias("text"), F.lit(0).alias("at")
    )
    for bit in reversed(range(n_shards.bit_length())):
        candidate_idx = F.col("at") + (1 << bit)
        should_advance = F.get(boundary_list, candidate_idx)["doc"] <= F.col("doc")
        df = df.withColumn(
            "at", F.when(should_advance, candidate_idx).otherwise(F.col("at"))
        )
    df = df.withColumns(
        {
            "border": F.get(boundary_list, "at"),
            "previous": F.get(boundary_list, F.col("at") - 1),
        }
    ).selectExpr(
        "doc",
        "text",
        "border.shard - if(doc = border.doc, pmod(hash(monotonically_increasing_id()), border.width), 0) AS shard",
        f"if(doc = border.doc AND shard = border.shard, coalesce(previous.shard, {n_shards - 1}), NULL) AS follows",
    )
    return Shards(df, n_shards)
