"""Convert the portal's raw log files (one Python dict literal per line) to JSON Lines."""

import json
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.errors import DataError, SetupError
from hearthlake.operators.parsing import convert_literals, convert_records
from hearthlake.sinks.converted_logs import ConvertedLogs
from hearthlake.sources.log_files import list_sources, read_lines

FILES_PER_BATCH = 1000


def convert_logs(
    spark: SparkSession, raw_folder: str, output: str, strict: bool = False
) -> ConvertedLogs:
    """Convert every raw file to JSON Lines, writing unparseable lines separately. Field types are not validated.

    Existing output is never overwritten. With ``strict``, any unparseable line fails the job before it writes.
    """
    logs = _create_output(spark, output)
    converted = convert_literals(read_lines(spark, raw_folder))
    if strict and (rejected := converted.filter("reason IS NOT NULL").first()):
        raise DataError(
            f"{rejected.source_file} has an unreadable line ({rejected.reason}): {rejected.line}"
        )
    logs.write(converted)
    return logs


def consolidate_logs(
    spark: SparkSession, raw_folder: str, output: str
) -> ConvertedLogs:
    """Convert all raw files into one new folder containing only records that the main load accepts.

    Lines with a search field of the wrong type are rejected along with unparseable lines.
    """
    logs = _create_output(spark, output)
    logs.write(convert_records(read_lines(spark, raw_folder)))
    return logs


class ResumableConversion:
    """A checkpointed version of ``convert_logs`` for inputs that are too large to reprocess after a failure.

    Files are converted in batches, and each batch is checkpointed in ``finished/`` once its output is complete. Each
    instance starts a new run, which skips checkpointed files and overwrites any partial output of the others.
    """

    def __init__(self, spark: SparkSession, raw_folder: str, output: str):
        self.logs = ConvertedLogs(spark, output)
        self._sources = list_sources(spark, raw_folder)
        self._lines = read_lines(spark, raw_folder)
        self._finished = self.logs.root / "finished"
        self._steps = [
            json.loads(checkpoint_file.read_text())
            for checkpoint_file in self._finished.children()
        ]
        self._run = (
            max((checkpoint["run"] for checkpoint in self._steps), default=0) + 1
        )

    def pending(self) -> list[str]:
        """Return the source files that no run has finished converting."""
        finished = {
            source for checkpoint in self._steps for source in checkpoint["sources"]
        }
        return [source for source in self._sources if source not in finished]

    def convert(self, sources: list[str]) -> None:
        """Read and convert only the given source files, then checkpoint them as finished."""
        lines = self._lines.filter(F.col("source_file").isin(sources))
        self.logs.replace_sources(convert_literals(lines))
        checkpoint = {"run": self._run, "sources": sources}
        self._finished.add_file(f"{len(self._steps):08}.json", json.dumps(checkpoint))
        self._steps.append(checkpoint)

    def finish(self, files_per_batch: int = FILES_PER_BATCH) -> int:
        """Convert all pending files and return the number converted."""
        pending = self.pending()
        for sources in batched(pending, files_per_batch):
            self.convert(list(sources))
        return len(pending)

    def report(self) -> DataFrame:
        """Return each source file's total, accepted and rejected line counts, and the run that finished it."""
        for folder in (self._finished, self.logs.accepted, self.logs.rejected):
            folder.make_folder()
        checkpoints = self.logs.spark.read.schema(
            "run int, sources array<string>"
        ).json(self._finished.path)
        outputs = self.logs.read().selectExpr(
            "source_file", "json_line IS NOT NULL AS accepted"
        )
        return (
            self._lines.selectExpr("source_file", "true AS given")
            .unionByName(outputs, allowMissingColumns=True)
            .unionByName(
                checkpoints.selectExpr("explode(sources) AS source_file", "run"),
                allowMissingColumns=True,
            )
            .groupBy("source_file")
            .agg(
                F.expr("count(given) AS n_lines"),
                F.expr("count_if(accepted) AS n_accepted"),
                F.expr("count_if(NOT accepted) AS n_rejected"),
                F.expr("max(run) AS finished_in_run"),
            )
        )


def _create_output(spark: SparkSession, output: str) -> ConvertedLogs:
    logs = ConvertedLogs(spark, output)
    if logs.root.exists():
        raise SetupError(f"the output {output} already exists")
    return logs
