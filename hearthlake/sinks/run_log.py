"""The status and row counts of each full load, stored as JSON alongside its output."""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame

from hearthlake.errors import SetupError
from hearthlake.files import Location

logger = logging.getLogger(__name__)

_STARTED, _ENDED = "started.json", "ended.json"


@dataclass
class Run:
    """Metadata for one load. ``status`` is running, failed or succeeded; ``stages`` holds row counts by stage."""

    job: str
    mergeable: bool = False
    status: str = "running"
    stages: dict[str, int] = field(default_factory=dict)


class RunLog:
    """Run history, stored as one numbered folder per run. A killed run keeps the status ``running``."""

    def __init__(self, location: Location):
        self._location = location

    @contextmanager
    def record(self, run: Run) -> Iterator[Run]:
        """Record the ``with`` block as a run. The block adds its row counts to ``run.stages``."""
        run_folder = self._location / f"{self.last_number() + 1:08}"
        run_folder.add_file(_STARTED, json.dumps(asdict(run)))
        run.status = "failed"
        try:
            yield run
            run.status = "succeeded"
        finally:
            run_folder.add_file(_ENDED, json.dumps(asdict(run)))
            logger.info("%s %s: %s", run.job, run.status, run.stages)

    def last_number(self) -> int:
        """Return the latest run number, or 0 if there are no runs."""
        return max(
            (int(folder.name) for folder in self._location.children()), default=0
        )

    def last(self) -> Run | None:
        """Return the latest run, or ``None`` if there are no runs."""
        report = self._last_report()
        return Run(**json.loads(report.read_text())) if report else None

    def last_stages(self) -> DataFrame:
        """Return ``n_rows`` for each ``stage`` of the latest run."""
        report = self._last_report()
        if report is None:
            raise SetupError(f"no run is recorded in {self._location.path}")
        report_df = self._location.spark.read.schema("stages map<string, bigint>").json(
            report.path
        )
        return report_df.selectExpr("explode(stages) AS (stage, n_rows)")

    def _last_report(self) -> Location | None:
        reports = (
            folder / name
            for folder in reversed(self._location.children())
            for name in (_ENDED, _STARTED)
        )
        return next((report for report in reports if report.exists()), None)
