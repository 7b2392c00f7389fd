"""Helpers for building small document tables. All texts are synthetic test data."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "label",
    "fingerprint",
    "repeats",
    "kept_text",
    "shard",
    "count",
    "a.b",
    "_lookup_doc",
)


def generate_text(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocab_size)}x{'.' * (rng.random() < 0.1)}"
        for _ in range(n_words)
    )


def edge_case_rows():
    """Return rows covering nulls, blanks, duplicate rows and IDs, extreme IDs, unusual characters and very long texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (5, "Two WORDS"),
        (6, generate_text(1, 60)),
        (6, generate_text(1, 60)),
        (7, generate_text(1, 60)),
        (8, generate_text(2, 30)),
        (8, generate_text(3, 30)),
        (None, generate_text(4, 25)),
        (None, None),
        (
            -(2**63),
            "İstanbul ẞ ǅ K e\u0301 \u00a0x\u2003 y\x85z \x00\x1c 😀 漢字かな ▁ \ufffd <s> <|endoftext|>",
        ),
        (2**63 - 1, "  padded,  on both\n\nsides \n"),
        (9, generate_text(5, 40_000)),
        (10, "a" * 150_000),
        (11, "la " * 5000),
    ]


def make_documents_table(rows):
    """Build an Arrow table from (doc_id, text[, lang]) rows, adding the other standard and conflicting columns."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
        "source": pa.array(
            ["made up" if i % 2 else None for i in range(len(rows))], pa.string()
        ),
        "n_chars": pa.array(
            [None if row[1] is None else len(row[1]) for row in rows], pa.int64()
        ),
    }
    return pa.table(
        columns
        | {
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        }
    )


def write_table(data_dir, name, table, n_files=3):
    """Write the rows round-robin across ``n_files`` Parquet files and return the data directory."""
    (data_dir / f"{name}.parquet").mkdir(parents=True)
    for part in range(n_files):
        row_indices = pa.array(range(part, len(table), n_files), pa.int64())
        pq.write_table(
            table.take(row_indices), data_dir / f"{name}.parquet" / f"{part}.parquet"
        )
    return str(data_dir)


def write_documents(data_dir, rows, n_files=3):
    return write_table(data_dir, "documents", make_documents_table(rows), n_files)


def make_documents_df(spark, rows):
    return spark.createDataFrame(make_documents_table(rows)).coalesce(2)


def evaluate_column(spark, column, texts):
    """Evaluate a column expression over ``text`` for each input and return the results in order."""
    return (
        make_documents_df(spark, list(enumerate(texts)))
        .select(column.alias("value"))
        .toArrow()["value"]
        .to_pylist()
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()
