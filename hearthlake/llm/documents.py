"""Document keys and helpers for joining per-document results back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.operators.joins import join_lookup, apply_join_hint
from hearthlake.scratch import MaterializedTable, store

KEY_TYPE = "struct<id: bigint, text_hash: bigint>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet file or folder ``<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def utf8_bytes(text: Column | str = "text") -> Column:
    """Return the result of ``sanitize_text`` as UTF-8 bytes."""
    return sanitize_text(text).cast("binary")


def document_key() -> Column:
    """Build the ``doc`` key column, which identifies and orders documents even when IDs are duplicated or null."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash")
    ).alias("doc")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Key each row by ``doc`` and nest its columns in a ``row`` struct to avoid collisions with operator columns."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def join_document_results(
    df: DataFrame, results: MaterializedTable, how: str = "left"
) -> DataFrame:
    """Join ``results``, which has one row per ``doc``. Avoids shuffling the text if its measured size is small."""
    return join_lookup(df, apply_join_hint(results), ["doc"], how)


def find_duplicate_keys(df: DataFrame) -> MaterializedTable | None:
    """Find duplicate ``doc`` keys. If all IDs are unique (the usual case), return None without reading the text."""
    duplicate_ids = materialize(df.groupBy("doc.id").count().filter("count > 1"))
    return (
        materialize(df.groupBy("doc").count().filter("count > 1").select("doc"))
        if duplicate_ids.n_rows
        else None
    )


def deduplicate_by_key(
    df: DataFrame, duplicate_keys: MaterializedTable | None
) -> DataFrame:
    """Keep one row per ``doc``, shuffling only the rows that match ``duplicate_keys``."""
    if not duplicate_keys or not duplicate_keys.n_rows:
        return df
    duplicates_df = join_document_results(df, duplicate_keys, "semi")
    return join_document_results(df, duplicate_keys, "anti").unionByName(
        duplicates_df.dropDuplicates(["doc"])
    )


def unpack_with_text(df: DataFrame, text_column: str) -> DataFrame:
    """Unpack ``row``, updating its ``text`` and any ``n_chars`` field from the non-null values of ``text_column``."""
    row = F.col("row")
    field_types = {field.name: field.dataType for field in df.schema["row"].dataType}
    if "n_chars" in field_types:
        row = row.withField(
            "n_chars",
            F.coalesce(
                F.length(text_column).cast(field_types["n_chars"]), "row.n_chars"
            ),
        )
    return df.select(
        row.withField("text", F.coalesce(text_column, "row.text")).alias("row")
    ).select("row.*")


def materialize(df: DataFrame, **metrics: Column) -> MaterializedTable:
    """Write ``df`` to shared storage and clean up its shuffle files so they do not accumulate across steps."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return store(df, **metrics)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
