"""A merge-on-read Parquet table with one row per key, where upsert cost is roughly proportional to the upserted rows.

Each partition consists of a snapshot and subsequent deltas, which are merged at read time. An upsert writes only a
delta, and compacts a partition into a new snapshot once its deltas cost half as much to read as the current snapshot.

Each version is a manifest of every partition's folders. It is committed only once the manifest is complete, so a failed
write leaves the table unchanged. A job deletes the folders it wrote as soon as no retained version references them.
"""

import json
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.files import Location
from hearthlake.operators.joins import join_matching_nulls

# Number of versions, including the latest, whose files remain available to readers.
RETAINED_VERSIONS = 4
# Estimated cost of opening a delta folder, expressed as the bytes that could be read in the same time.
OPEN_COST_BYTES = 1 << 20

# Optional boolean tombstone column that marks a key for deletion in an upsert.
DELETED = "_deleted"

# Maps each partition to its folders and their sizes in bytes. The snapshot folder comes first.
type Parts = dict[str, dict[str, int]]


class KeyedTable:
    """A table whose rows are uniquely identified by the nullable ``keys`` columns. Supports one writer at a time.

    ``part`` is a SQL expression that derives an integer partition ID from the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        part: str = "0",
    ):
        self._spark = spark
        self.root = Location(spark, folder)
        self._data, self._versions = self.root / "data", self.root / "committed"
        self._schema = schema
        self._keys = list(keys)
        self._part = part

    def version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there are no commits."""
        return max(
            (
                int(manifest.name.partition("-")[0])
                for manifest in self._versions.children()
            ),
            default=None,
        )

    def read(
        self, partition_filter: Callable[[int], bool] = lambda _: True
    ) -> DataFrame:
        """Read the latest version, scanning only the partitions that match ``partition_filter``."""
        return self._read(
            {
                partition: folders
                for partition, folders in self._current().items()
                if partition_filter(int(partition))
            }
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        version = self._next(version)
        self._commit(self._write(rows, version), version)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert ``rows``, deleting those flagged ``DELETED``. Keys must be unique and ``version``, if given, must be new."""
        version, partitions = self._next(version), self._current()
        deltas = self._write(rows, version)
        partitions |= {
            partition: partitions.get(partition, {}) | folders
            for partition, folders in deltas.items()
        }
        if to_compact := {
            partition: partitions.pop(partition)
            for partition in deltas
            if _needs_compaction(*partitions[partition].values())
        }:
            partitions |= self._write(self._read(to_compact), version)
            self._free(
                {folder for partition in to_compact for folder in deltas[partition]}
            )
        self._commit(partitions, version)

    def leftovers(self) -> list[Location]:
        """List earlier jobs' orphaned folders, which no retained version references. A job never deletes another's files."""
        referenced_folders = _get_referenced_folders(
            self._versions.children()[-RETAINED_VERSIONS:]
        )
        all_folders = (
            f"{write_folder.name}/{partition.name}"
            for write_folder in self._data.children()
            for partition in write_folder.children()
        )
        return [
            self._data / folder
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def _current(self) -> Parts:
        manifests = self._versions.children()
        return json.loads(manifests[-1].read_text()) if manifests else {}

    def _next(self, version: int | None) -> int:
        latest_version = self.version()
        min_version = 0 if latest_version is None else latest_version + 1
        if version is not None and version < min_version:
            raise ValueError(f"{self.root.path} is already at version {latest_version}")
        return min_version if version is None else version

    def _write(self, rows: DataFrame, version: int) -> Parts:
        folder = self._data.new_folder(f"{version:012}")
        partitioned_df = rows.withColumn("part", F.expr(self._part)).hint(
            "rebalance", "part"
        )
        partitioned_df.write.partitionBy("part").parquet(folder.path)
        return {
            partition: {f"{folder.name}/{subfolder.name}": subfolder.size()}
            for partition, subfolder in folder.partitions("part").items()
        }

    def _commit(self, partitions: Parts, version: int) -> None:
        self._versions.add_file(
            self._versions.new_folder(f"{version:012}").name, json.dumps(partitions)
        )
        manifests = self._versions.children()
        if len(manifests) > RETAINED_VERSIONS:
            expired_manifest, *retained_manifests = manifests[-RETAINED_VERSIONS - 1 :]
            self._free(
                _get_referenced_folders([expired_manifest])
                - _get_referenced_folders(retained_manifests)
            )
            self._versions.remove_own(expired_manifest.name)

    def _free(self, folders: set[str]) -> None:
        for folder in folders:
            self._data.remove_own(folder)
        for write_folder in {folder.partition("/")[0] for folder in folders}:
            if not (self._data / write_folder).children():
                self._data.remove_own(write_folder)

    def _read(self, partitions: Parts) -> DataFrame:
        def read_folders(folders: list[str]) -> DataFrame:
            paths = ((self._data / folder).path for folder in folders)
            return self._spark.read.schema(
                f"{self._schema}, {DELETED} boolean"
            ).parquet(*paths)

        if not partitions:
            return self._spark.createDataFrame([], self._schema).limit(0)
        df = read_folders([next(iter(folders)) for folders in partitions.values()])
        if delta_folders := [
            folder for folders in partitions.values() for folder in list(folders)[1:]
        ]:
            deltas_df = self._latest(read_folders(delta_folders))
            df = join_matching_nulls(
                df, deltas_df.select(*self._keys), self._keys, "anti"
            ).unionByName(deltas_df)
        return df.filter(f"{DELETED} IS NOT TRUE").drop(DELETED)

    def _latest(self, deltas_df: DataFrame) -> DataFrame:
        """Deduplicate deltas by key, keeping the row from the folder with the highest version."""
        value_struct = F.struct(
            *(column for column in deltas_df.columns if column not in self._keys)
        )
        write_folder = F.expr("split_part(_metadata.file_path, '/', -3)")
        latest_df = deltas_df.groupBy(*self._keys).agg(
            F.max_by(value_struct, write_folder).alias("_latest")
        )
        return latest_df.select(*self._keys, "_latest.*")


def _needs_compaction(snapshot_bytes: int, *delta_bytes: int) -> bool:
    """Return whether the deltas' read cost exceeds half the snapshot's. A few small deltas never trigger compaction."""
    return (
        2 * (sum(delta_bytes) + (len(delta_bytes) - 3) * OPEN_COST_BYTES)
        > snapshot_bytes
    )


def _get_referenced_folders(manifests: list[Location]) -> set[str]:
    return {
        folder
        for manifest in manifests
        for folder in chain(*json.loads(manifest.read_text()).values())
    }
