"""The data lake that the load jobs write to.

::

    clean_data/           cleaned and imputed searches
    enriched/country=*/   one row per searched area
    quarantine/           invalid log lines, with their source file, rejection reason and occurrence count
    seen_searches/        searches before imputation, used to deduplicate later batches
    place_names/          place names as of the last full load, for reports
    runs/                 status and row counts of each full load
    staging/, journal/    pending and committed incremental changes

A full load can always be rerun from its sources. An incremental change cannot, so its data is written to
``staging/`` before it is committed; if the commit is interrupted, the next writer completes it. Only one job may
write to a lake at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from hearthlake.errors import SourceError
from hearthlake.files import Location, ManagedFolder
from hearthlake.schema import CLEAN_SCHEMA, ENRICHED_SCHEMA, SEARCH_SCHEMA
from hearthlake.sinks.dataset import Dataset
from hearthlake.sinks.run_log import Run, RunLog

logger = logging.getLogger(__name__)

WRONG_LOCALE_MESSAGE = "start Spark with LC_ALL=C.UTF-8, or it garbles and skips countries whose name is not ASCII"

# Object stores implement a move as a copy, so run this many concurrently.
PARALLEL_MOVES = 32

_PLAN_FILE = "plan.json"
_QUARANTINE_SCHEMA = "source_file string, line string, reason string, n_copies bigint"


class Lake:
    """The datasets under one output folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.root = Location(spark, folder)
        if not self.root.takes_any_name():
            logger.warning(WRONG_LOCALE_MESSAGE)
        self.clean = Dataset(self.root / "clean_data", CLEAN_SCHEMA)
        self.enriched = Dataset(
            self.root / "enriched", ENRICHED_SCHEMA, "country", exploded="areaid"
        )
        self.quarantine = Dataset(self.root / "quarantine", _QUARANTINE_SCHEMA)
        self.seen = Dataset(
            self.root / "seen_searches",
            f"{SEARCH_SCHEMA}, search_week string",
            "search_week",
        )
        self.place_names = Dataset(
            self.root / "place_names", "geographyid bigint, name string"
        )
        self.runs = RunLog(self.root / "runs")
        self._staging = self.root / "staging"
        self._journal = self.root / "journal"

    def full_load(
        self, job: str, mergeable: bool = False
    ) -> AbstractContextManager[Run]:
        """Record the ``with`` block as a full load. Pending changes are committed first so none is applied after it."""
        self.finish_pending()
        return self.runs.record(Run(job, mergeable))

    def require_loaded(self) -> None:
        """Raise if the clean or enriched dataset is missing, or if the last full load did not succeed."""
        for dataset in (self.clean, self.enriched):
            if not dataset.exists():
                raise SourceError(
                    f"the lake {self.root.path} has no dataset {dataset.location.name}"
                )
        if (run := self.runs.last()) and run.status != "succeeded":
            raise SourceError(f"the last load of {self.root.path} has not succeeded")

    def remembers_searches(self) -> bool:
        """Return whether ``seen`` covers every search in the clean dataset, so a merge can deduplicate against it."""
        if run := self.runs.last():
            return run.mergeable and run.status == "succeeded"
        return self.seen.exists() or not self.clean.exists()

    @contextmanager
    def change(self, name: str, repeatable: bool = False) -> Iterator[StagedChange]:
        """Stage a change in the ``with`` block and commit it if the block exits without an error.

        ``name`` identifies the change for ``has_applied``, unless it is ``repeatable`` and gets a unique name per run.
        Call ``finish_pending`` before reading any data that the change depends on.
        """
        staging_folder = self._staging.new_folder(name)
        change = StagedChange(
            staging_folder.name if repeatable else name, staging_folder
        )
        try:
            yield change
        except Exception:
            change.discard()
            raise
        staging_folder.add_file(_PLAN_FILE, json.dumps(change.plan))
        self._apply(change.plan, staging_folder)
        change.discard()

    def join(self, parent_change: StagedChange) -> StagedChange:
        """Stage a change to this lake that commits as part of another lake's change, before that lake's own writes."""
        staging_folder = self._staging.new_folder("part")
        return parent_change.add_part(
            self.root, StagedChange(staging_folder.name, staging_folder)
        )

    def has_applied(self, name: str) -> bool:
        """Return whether the named change is fully committed."""
        return (self._journal / name).exists()

    def finish_pending(self) -> None:
        """Finish committing any fully staged changes, and delete this run's staging files."""
        for folder in self._staging.children():
            if (folder / _PLAN_FILE).exists():
                plan = json.loads((folder / _PLAN_FILE).read_text())
                if not self.has_applied(plan["name"]):
                    self._apply(plan, folder)
                self._staging.remove_own(folder.name)

    def leftovers(self) -> list[Location]:
        """List orphaned staging folders whose changes are committed. A job never deletes another job's files."""
        plan_files = {
            folder: folder / _PLAN_FILE
            for folder in self._staging.children()
            if (folder / _PLAN_FILE).exists()
        }
        return [
            folder
            for folder, file in plan_files.items()
            if self.has_applied(json.loads(file.read_text())["name"])
        ]

    def _apply(self, plan: dict[str, Any], staging_folder: Location) -> None:
        for root, part_plan in plan.get("parts", {}).items():
            other_lake = Lake(self.spark, root)
            if not other_lake.has_applied(part_plan["name"]):
                other_lake._apply(part_plan, other_lake._staging / part_plan["name"])
        for dataset in (self.clean, self.enriched, self.quarantine, self.seen):
            name = dataset.location.name
            staged = dataset.under(staging_folder)
            if name in plan["appends"]:
                _move_files(staged, dataset)
            if replacement := plan["replacements"].get(name):
                file_bytes = replacement["file_bytes"]
                staged_df = (
                    staged.read_in_shares_of(file_bytes)
                    if file_bytes
                    else staged.read()
                )
                if dataset.partition_by:
                    dataset.overwrite_partitions(staged_df, replacement["partitions"])
                else:
                    dataset.save(staged_df, "overwrite")
        self._journal.add_file(plan["name"], json.dumps(plan))


class StagedChange:
    """Staged writes to several datasets that are committed together."""

    def __init__(self, name: str, folder: ManagedFolder):
        self.plan = {"name": name, "appends": [], "replacements": {}, "parts": {}}
        self._folder = folder
        self._parts: list[StagedChange] = []

    def add_part(self, root: Location, part: StagedChange) -> StagedChange:
        """Register a change to the lake at ``root`` as part of this change."""
        self.plan["parts"][root.qualified()] = part.plan
        self._parts.append(part)
        return part

    def discard(self) -> None:
        """Delete the staged files."""
        for part in self._parts:
            part.discard()
        self._folder.remove()

    def append(
        self,
        dataset: Dataset,
        rows: DataFrame,
        expected_rows: int | None = None,
        **aggregates: Column,
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Stage rows to append.

        Return the staged rows, readable only within the ``with`` block, and metrics: ``n_rows`` and the ``aggregates``.
        """
        staged = dataset.under(self._folder)
        metrics = staged.write(rows, expected_rows, **aggregates)
        self.plan["appends"].append(dataset.location.name)
        return staged.read(), metrics

    def replace(
        self,
        dataset: Dataset,
        rows: DataFrame,
        partitions: Collection[str | None] = (),
        file_bytes: int | None = None,
    ) -> int:
        """Stage an overwrite of ``partitions``, or of an unpartitioned dataset. ``rows`` may derive from the old data.

        Output files are about ``file_bytes`` each if given, and otherwise follow the task layout. Return the row count.
        """
        n_rows = dataset.under(self._folder).save(rows, "overwrite")["n_rows"]
        self.plan["replacements"][dataset.location.name] = {
            "partitions": list(partitions),
            "file_bytes": file_bytes,
        }
        return n_rows


def _move_files(staged: Dataset, destination: Dataset) -> None:
    """Publish staged files. File names are unique and each move is atomic, so this is safe to resume."""
    destination.location.make_folder()
    if staged.partition_by:
        folder_moves = [
            (folder, destination.location / folder.name)
            for folder in staged.partitions().values()
        ]
    else:
        folder_moves = [(staged.location, destination.location)]

    def prepare_file_moves(
        source: Location, target: Location
    ) -> list[tuple[Location, Location]]:
        target.make_folder()
        return [(file, target / file.name) for file in source.children()]

    with ThreadPoolExecutor(PARALLEL_MOVES) as pool:
        file_moves = chain.from_iterable(
            pool.map(lambda move: prepare_file_moves(*move), folder_moves)
        )
        list(pool.map(lambda move: Location.move_to(*move), file_moves))
