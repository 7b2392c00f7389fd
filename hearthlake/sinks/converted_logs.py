"""Output sink for the raw log conversion.

::

    outcome=accepted/source_file=*/   JSON lines, read by the main load
    outcome=rejected/source_file=*/   rejected lines, each as JSON with ``line`` and ``reason``

A single write produces both partitions, so each line is read and converted once, without a shuffle. ``line_id`` is
preserved if present. Accepted lines store it as a leading ``_line_id`` key, which the main load ignores.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.files import Location
from hearthlake.functions.json_text import UNLIMITED_JSON_OPTIONS
from hearthlake.schema import LOG_KEY_TYPES, LOG_SCHEMA
from hearthlake.scratch import observe_metrics
from hearthlake.sources.log_files import ACCEPTED_FOLDER, read_lines

logger = logging.getLogger(__name__)

_NUMBERED_JSON = """'{"_line_id": ' || line_id || if(json_line = '{}', '', ', ') || substr(json_line, 2)"""
_LINE_ID_PATTERN = r'\A\{"_line_id": (-?\d+)(?:, )?'
_REJECTED_SCHEMA = "line_id bigint, line string, reason string, source_file string"


class ConvertedLogs:
    """Accepted and rejected lines, partitioned by source file. Writers expect ``parsing.convert_literals`` output."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.root = Location(spark, folder)
        self.accepted = self.root / ACCEPTED_FOLDER
        self.rejected = self.root / "outcome=rejected"

    def write(
        self, converted_df: DataFrame, mode: str = "errorifexists"
    ) -> dict[str, int]:
        """Write the full output and return the total (``n_rows``) and accepted (``n_accepted``) line counts."""
        return self._save(converted_df, mode, "static")

    def replace_sources(self, converted_df: DataFrame) -> None:
        """Overwrite only the source file partitions present in ``converted_df``."""
        self._save(converted_df, "overwrite", "dynamic")

    def write_batch(self, converted_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently: each batch has its own partitions, which a replay overwrites."""
        self._save(
            converted_df.withColumn("batch", F.lit(batch_id)),
            "overwrite",
            "dynamic",
            "batch",
        )

    def read(self, numbered: bool = False) -> DataFrame:
        """Return one row per line, with ``source_file`` and either ``json_line`` or ``rejected_line`` and ``reason``.

        Set ``numbered`` to include each line's original ``line_id``.
        """
        accepted_df = read_lines(self.spark, self.accepted.path)
        rejected_df = self.rejected_lines()
        keys = ["source_file"]
        if numbered:
            keys.insert(0, "line_id")
            line_id = F.regexp_extract("line", _LINE_ID_PATTERN, 1).cast("bigint")
            accepted_df = accepted_df.withColumns(
                {
                    "line_id": line_id,
                    "line": F.regexp_replace("line", _LINE_ID_PATTERN, "{"),
                }
            )
        return accepted_df.selectExpr(*keys, "line AS json_line").unionByName(
            rejected_df.selectExpr(*keys, "line AS rejected_line", "reason"),
            allowMissingColumns=True,
        )

    def rejected_lines(self) -> DataFrame:
        """Read each rejected ``line`` with its ``source_file`` and rejection ``reason``."""
        return (
            self.spark.read.schema(_REJECTED_SCHEMA)
            .options(**UNLIMITED_JSON_OPTIONS)
            .json(self.rejected.path)
        )

    def records(self) -> DataFrame:
        """Read ``source_file`` and the typed search fields from ingested logs. All accepted lines must be valid records."""
        reader = self.spark.read.schema(f"{LOG_SCHEMA}, source_file string").options(
            **UNLIMITED_JSON_OPTIONS
        )
        parsed_df = reader.json(self.accepted.path, mode="FAILFAST")
        return parsed_df.selectExpr(
            "source_file", *(f"{key} AS {key.lower()}" for key in LOG_KEY_TYPES)
        )

    def _save(
        self,
        converted_df: DataFrame,
        mode: str,
        overwrite_mode: str,
        *extra_partition_cols: str,
    ) -> dict[str, int]:
        has_line_id = "line_id" in converted_df.columns
        accepted_sql, rejected_fields_sql = (
            (_NUMBERED_JSON, "line_id, line, reason")
            if has_line_id
            else ("json_line", "line, reason")
        )
        output_df = converted_df.selectExpr(
            f"coalesce({accepted_sql}, to_json(struct({rejected_fields_sql}))) AS value",
            "if(json_line IS NULL, 'rejected', 'accepted') AS outcome",
            "source_file",
            *extra_partition_cols,
        )
        observed_df, observation = observe_metrics(
            output_df, n_accepted=F.expr("count_if(outcome = 'accepted')")
        )
        writer = observed_df.write.mode(mode).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy("outcome", "source_file", *extra_partition_cols).text(
            self.root.path
        )
        self.accepted.make_folder()
        self.rejected.make_folder()
        counts = observation.get
        logger.info("accepted %(n_accepted)d of %(n_rows)d lines", counts)
        return counts
