"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are written to Parquet on shared storage and read back, so
losing an executor recomputes at most part of one stage. Every stage except the last preserves its input columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from hearthlake.llm import language, packing, pii, simhash, substrings
from hearthlake.llm.documents import read_corpus_table
from hearthlake.llm.queries import PACKING_TOKENIZER, is_held_out, explode_pieces
from hearthlake.llm.vocabularies import tokenizer_path
from hearthlake.scratch import output_folder, scratch_scope
from hearthlake.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are not confidently classified as one of the labelled languages."""
    return language.filter_by_language(
        docs, language.train(docs.filter(~is_held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (3-word shingles, linked at Hamming distance <= 2)."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate spans of 20 or more words, keeping the first occurrence. Documents left empty are dropped."""
    return substrings.remove_duplicate_spans(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace emails, IP addresses, card numbers and phone numbers, including obfuscated ones, with tags."""
    return pii.redact_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents in order into 1,024-token sequences and return one row per piece."""
    return explode_pieces(
        packing.pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each writes to its own subdirectory of a new ``output_dir``."""
    output_root = output_folder(spark, output_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet((output_root / name).path)
        docs = spark.read.schema(stage_df.schema).parquet((output_root / name).path)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Filter, deduplicate, redact and pack a table of documents."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result of each stage")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.tables, options.output)


if __name__ == "__main__":
    main()
