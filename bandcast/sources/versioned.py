"""Versioned Parquet tables with atomic, idempotent updates.

An update writes the affected partitions to a new directory, then commits a small manifest that
maps each partition to its directory. Readers see the previous version until the commit, and
repeating an update with the same version number is a no-op.
"""

import json
from collections.abc import Callable, Sequence
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bandcast.session import create_small_df
from bandcast.sources.files import Files, OwnFolder

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# A superseded version stays available to in-flight readers for this many newer commits.
RETAINED_VERSIONS = 2

_PARTITION_COLUMN = "part"


class VersionedTable:
    """A copy-on-write table. ``partition`` maps each row to an integer that is constant per key.

    Readers need only the path; ``schema`` defines the columns of an empty table. Only one writer
    at a time is supported. It deletes the directories it wrote once they are superseded and past
    retention. Those from earlier writers are never deleted; ``superseded_folders`` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition: Column | None = None,
    ):
        self._spark = spark
        self._files = Files(spark)
        self._folder = path
        self._schema = schema
        self._partition = F.lit(0) if partition is None else partition
        # Maps each directory created by this writer to the last version that references it.
        self._written: dict[OwnFolder, int] = {}

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there is none."""
        return max(
            map(int, self._files.names_in(f"{self._folder}/manifests")), default=-1
        )

    def read(self) -> DataFrame:
        """Read a snapshot of the latest version, unaffected by later updates."""
        return self._read(self._manifest())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df`` as a new version."""
        self._publish(self.version + 1, self._partitioned(df), kept={})

    def append(self, df: DataFrame, version: int) -> None:
        """Append ``df`` as a new partition. Only for tables that are never merged into."""
        if version > self.version:
            self._publish(
                version,
                df.withColumn(_PARTITION_COLUMN, F.lit(version)),
                self._manifest(),
            )

    def merge(
        self, updates_df: DataFrame, merge_fn: MergeFunction, version: int | None = None
    ) -> None:
        """Rewrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

        ``updates_df`` is evaluated twice, so materialize it if it is expensive to compute.
        """
        latest_version = self.version
        manifest = self._manifest()
        version = latest_version + 1 if version is None else version
        if version > latest_version:
            affected_ids = updates_df.select(self._partition).distinct().collect()
            partition_names = [
                f"{_PARTITION_COLUMN}={partition_id}"
                for (partition_id,) in affected_ids
            ]
            existing_df = self._read(
                {
                    name: manifest.pop(name)
                    for name in partition_names
                    if name in manifest
                }
            )
            self._publish(
                version, self._partitioned(merge_fn(existing_df, updates_df)), manifest
            )

    def superseded_folders(self) -> list[str]:
        """List the data directories that the latest version doesn't reference."""
        referenced = {"manifests", *self._manifest().values()}
        return [
            f"{self._folder}/{n}"
            for n in self._files.names_in(self._folder)
            if n not in referenced
        ]

    def _manifest(self) -> dict[str, str]:
        if (version := self.version) < 0:
            return {}
        return json.loads(self._files.read_text(f"{self._folder}/manifests/{version}"))

    def _read(self, manifest: dict[str, str]) -> DataFrame:
        if not manifest:
            return create_small_df(self._spark, [], self._schema or StructType())
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(
            *(
                f"{self._folder}/{version_dir}/{name}"
                for name, version_dir in manifest.items()
            )
        )

    def _partitioned(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance: one file per small partition, many per large."""
        return df.withColumn(_PARTITION_COLUMN, self._partition).hint(
            "rebalance", _PARTITION_COLUMN
        )

    def _publish(self, version: int, df: DataFrame, kept: dict[str, str]) -> None:
        # Use a unique directory per attempt so files from a failed write can't conflict with a retry.
        version_dir = self._files.make_folder(f"{self._folder}/v{version}-")
        df.write.mode("append").partitionBy(_PARTITION_COLUMN).parquet(version_dir.path)
        manifest = kept | dict.fromkeys(
            self._files.names_in(version_dir.path), basename(version_dir.path)
        )
        self._files.publish(f"{self._folder}/manifests/{version}", json.dumps(manifest))

        self._written[version_dir] = version
        for directory, last_used_version in list(self._written.items()):
            if basename(directory.path) in manifest.values():
                self._written[directory] = version
            elif version - last_used_version > RETAINED_VERSIONS:
                directory.remove()
                del self._written[directory]


class MergeOnReadTable(VersionedTable):
    """A keyed table whose write cost depends on the update's size, not its key distribution.

    Each update is written as a separate delta layer. Reads apply ``combine_fn``, which reduces each
    key to one row regardless of row order. The newest layers are compacted once they reach half the
    size of the next older layer, which keeps the layer count and write amplification low.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        combine_fn: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._key, self._combine = key, combine_fn

    def read(self) -> DataFrame:
        """Read the merged rows. Layers are sorted, so a key filter skips most of the data."""
        layers = self._manifest()
        return (
            self._combine(self._read(layers)) if len(layers) > 1 else self._read(layers)
        )

    def replace(self, df: DataFrame) -> None:
        self._publish_layer(self.version + 1, df, kept={})

    def add(self, updates_df: DataFrame, version: int | None = None) -> None:
        """Commit ``updates_df`` as a new layer. It must contain one row per key."""
        latest_version = self.version
        layers = self._manifest()
        version = latest_version + 1 if version is None else version
        if version > latest_version:
            if to_compact := {
                name: layers.pop(name) for name in self._due_for_compaction(layers)
            }:
                updates_df = self._combine(
                    self._read(to_compact).unionByName(updates_df)
                )
            self._publish_layer(version, updates_df, layers)

    def _due_for_compaction(self, layers: dict[str, str]) -> list[str]:
        candidates, total_bytes = [], 0
        for name, version_dir in reversed(layers.items()):
            layer_bytes = self._files.size(f"{self._folder}/{version_dir}")
            if candidates and layer_bytes > 2 * total_bytes:
                break
            candidates.append(name)
            total_bytes += layer_bytes
        return candidates if len(candidates) > 1 else []

    def _publish_layer(self, version: int, df: DataFrame, kept: dict[str, str]) -> None:
        layer_df = df.repartitionByRange(self._key).withColumn(
            _PARTITION_COLUMN, F.lit(version)
        )
        self._publish(
            version, layer_df.sortWithinPartitions(_PARTITION_COLUMN, self._key), kept
        )


def week_partition(date_col: str) -> Column:
    """Return a weekly partition ID. Batches cover recent days, so older weeks aren't rewritten."""
    return F.floor(F.unix_date(date_col) / 7)


def upsert_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that upserts rows by ``keys``."""
    return lambda existing_df, updates_df: existing_df.join(
        updates_df, list(keys), "left_anti"
    ).unionByName(updates_df)
