"""Locate and read the vocabulary files of pretrained tokenizers."""

import os

from pyspark.sql import SparkSession

from hearthlake.errors import SetupError
from hearthlake.files import Location

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Vocabularies are serialized and sent to executors with the tasks. Published ones are only a few megabytes.
MAX_FILE_BYTES = 64 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the local directory ``$TOKENIZER_DIR``."""
    if not folder and not os.environ.get(TOKENIZER_DIR_ENV_VAR):
        raise SetupError(
            f"pass the folder that holds {name}, or name it in {TOKENIZER_DIR_ENV_VAR}"
        )
    return f"{folder or 'file:' + os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}/{name}"


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file from any filesystem Spark supports. Executors do not need a local copy."""
    file = Location(SparkSession.active(), path)
    if not file.exists() or file.size() > MAX_FILE_BYTES:
        raise SetupError(
            f"there is no tokenizer file of at most {MAX_FILE_BYTES >> 20} MB at {path}"
        )
    return file.read_bytes()
