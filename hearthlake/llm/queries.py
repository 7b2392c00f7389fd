"""Queries that run each operator on a full table in a data directory and summarise the output as comparable digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.llm import (
    language,
    licenses,
    mtree,
    packing,
    pii,
    sentence_pieces,
    simhash,
    substrings,
    warc,
)
from hearthlake.llm.documents import (
    document_key,
    read_corpus_table,
    materialize,
    sanitize_text,
    join_document_results,
)
from hearthlake.llm.license_templates import LICENSE_NAMES, TEMPLATES
from hearthlake.llm.vocabularies import tokenizer_path
from hearthlake.scratch import output_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def archived_pages(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, make the archives seekable and read them back."""
    folder = output_folder(spark, output, "archives")
    monolithic_path = (folder / "monolithic").path
    seekable_path = (folder / "seekable").path
    warc.write_archives(read_corpus_table(spark, sf_dir, "pages"), monolithic_path)
    warc.normalise_archives(spark, monolithic_path, seekable_path)
    return warc.resolve_revisits(warc.read_records(spark, seekable_path)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "is_intact",
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for every 50th vector, quantised to steps of 1/256."""
    vectors_df = read_corpus_table(spark, sf_dir, "embeddings").selectExpr(
        "vec_id",
        "transform(embedding, x -> if(abs(x) < double('inf'), floor(256 * double(x)), NULL)) AS embedding",
    )
    return mtree.top_inner_products(
        mtree.build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), k=5
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's unobfuscated PII counts by type, a digest of those spans, and the full span list."""

    def format_spans(column_name: str) -> Column:
        return F.expr(
            f"array_join(transform({column_name}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    spans_df = read_corpus_table(spark, sf_dir).select(
        "doc_id", pii.find_personal_data("text").alias("spans")
    )
    return spans_df.withColumn(
        "plain", F.expr("filter(spans, span -> span.plain)")
    ).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(plain, span -> span.kind = '{pii_type}'))) AS n_{pii_type}"
            )
            for pii_type in pii.PII_TYPES
        ),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def license_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return where each document mentions the four most common licenses, along with all its labels and its top score."""

    def format_labels(column_name: str) -> Column:
        return F.concat_ws(",", F.sort_array(column_name)).alias(column_name)

    docs = read_corpus_table(spark, sf_dir)
    is_base = F.col("template").isin([TEMPLATES.index(name) for name in LICENSE_NAMES])
    license_stats_df = (
        licenses.find_licenses(docs)
        .groupBy("doc")
        .agg(
            F.count_if(is_base).alias("n_base"),
            F.min(F.when(is_base, F.col("start"))).alias("first_word"),
            F.max(F.when(is_base, F.col("start"))).alias("last_word"),
            F.collect_set(F.when(is_base, F.col("label"))).alias("base_labels"),
            F.collect_set("label").alias("labels"),
            F.max("score").alias("score"),
        )
    )
    word_counts_df = docs.select(
        "doc_id", document_key(), licenses.word_count("text").alias("n_words")
    )
    columns = [
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        format_labels("base_labels"),
        format_labels("labels"),
        "score",
    ]
    return (
        join_document_results(word_counts_df, materialize(license_stats_df))
        .fillna(0, ["n_base", "score"])
        .select("doc_id", *columns)
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the 25% of documents marked ``held_out``."""
    docs = read_corpus_table(spark, sf_dir)
    model = language.train(docs.filter(~is_held_out()))
    predictions_df = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        language.identify_language("text", model).alias("label"),
    )
    return predictions_df.selectExpr(
        "doc_id",
        "held_out",
        "label.lang AS lang_pred",
        "label.score",
        "array_join(transform(label.spans, span -> concat_ws(':', span.lang, span.start, span.end)), ',') AS spans",
    )


def is_held_out() -> Column:
    """Return whether a document is in the holdout set used to measure accuracy. False for a null id."""
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each document piece."""
    return explode_pieces(
        packing.pack_documents(
            read_corpus_table(spark, sf_dir),
            tokenizer_path(PACKING_TOKENIZER, tokenizers),
        )
    )


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with a checksum of its token ids."""
    return sequences_df.select("sequence_id", "ids", F.inline("pieces")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(substring(ids, int(4 * offset + 1), int(4 * length))) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def piece_round_trips(
    spark: SparkSession, sf_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    round_trip_col = sentence_pieces.round_trip(
        "text", tokenizer_path(PIECE_MODEL, tokenizers)
    )
    return (
        read_corpus_table(spark, sf_dir)
        .select("doc_id", round_trip_col.alias("coded"))
        .selectExpr(
            "doc_id",
            "bigint(size(coded.ids)) AS n_tokens",
            "sha2(array_join(cast(coded.ids AS array<string>), ','), 256) AS ids_sha256",
            "sha2(coded.decoded, 256) AS decoded_sha256",
        )
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest id among the near duplicates that it is linked to."""
    return simhash.near_duplicate_classes(read_corpus_table(spark, sf_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def words_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, count the words that duplicate an earlier passage of 20 or more words, and hash the rest."""
    deduplicated_text = F.regexp_replace(
        F.coalesce("kept_text", sanitize_text("row.text")), r"\s(?:\s+|(?<! ))", " "
    )
    return substrings.annotate_duplicate_spans(
        read_corpus_table(spark, sf_dir).select("doc_id", "text")
    ).select(
        "row.doc_id",
        "n_words",
        F.expr(
            "aggregate(repeats, 0L, (total, repeat) -> total + repeat.end - repeat.start) AS n_removed"
        ),
        F.sha2(F.trim(deduplicated_text), 256).alias("kept_sha256"),
    )
