"""Upserts into plain Parquet, for clusters without a transactional table format."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import concat_ws, desc, lit, pmod, row_number, xxhash64

from cohortflow.runtime import checkpoint, collect_small
from cohortflow.sources.folders import (
    list_completed_folders,
    read_text,
    write_folder,
    write_text,
)

MANIFEST = "_partitions.json"

# Maps each partition to the folders that contain its current rows, oldest first.
Manifest = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key. Upsert cost scales with the data affected.

    Rows are partitioned by the integer key ``period``, such as a day, and by a hash of the first key into
    ``buckets`` buckets. Each upsert commits a folder of changed rows and readers select the latest row per key, so
    upserts are atomic. A partition that has been updated ``compact_every`` times is compacted on its next update.
    Lookups scan only the partitions for the requested keys.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    period: str | None = None
    buckets: int = 8
    compact_every: int = 16

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        manifest = self._manifest()
        return self._newest(self._scan(manifest, manifest), manifest)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows matching ``keys_df``, which holds the first key, ``period`` and any other keys."""
        manifest = self._manifest()
        stored_df = self._scan(
            manifest, self._partitions_of(keys_df) if manifest else []
        )
        return self._newest(
            stored_df.join(keys_df, keys_df.columns, "left_semi"), manifest
        )

    def labels(self) -> list[str]:
        """Return the labels of all committed upserts, oldest first."""
        return [
            folder.split(".")[-2]
            for folder in list_completed_folders(self.spark, self.path)
        ]

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert or replace the rows in ``df``, whose keys must be unique. Reusing a committed label is a no-op."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"The label {label!r} may hold only letters, digits, hyphens and underscores."
            )
        labels = self.labels()
        if label in labels:
            return
        df, manifest = checkpoint(df), self._manifest()
        affected_partitions = self._partitions_of(df)
        partitions_to_compact = {
            name
            for name in affected_partitions
            if len(manifest.get(name, [])) >= self.compact_every
        }
        if partitions_to_compact:
            unchanged_df = self._newest(
                self._scan(manifest, partitions_to_compact), manifest
            ).join(df, list(self.keys), "left_anti")
            df = unchanged_df.unionByName(df)

        def write_version(folder):
            versioned_df = df.withColumns(
                {"_version": lit(len(labels)), "part": self._partition()}
            )
            clustered_df = versioned_df.hint("rebalance", "part").sortWithinPartitions(
                "part", *self.keys
            )
            clustered_df.write.partitionBy("part").parquet(folder)
            folder_name = folder.rpartition("/")[2]
            manifest_updates = {
                name: (
                    [folder_name]
                    if name in partitions_to_compact
                    else [*manifest.get(name, []), folder_name]
                )
                for name in affected_partitions
            }
            write_text(
                self.spark,
                f"{folder}/{MANIFEST}",
                json.dumps([self._layout, {**manifest, **manifest_updates}]),
            )

        write_folder(self.spark, self.path, f"{len(labels):09d}.{label}", write_version)

    @property
    def _layout(self) -> dict:
        return {"period": self.period, "buckets": self.buckets}

    def _partition(self) -> Column:
        period_columns = [self.period] if self.period else []
        return concat_ws(
            "_", *period_columns, pmod(xxhash64(self.keys[0]), lit(self.buckets))
        )

    def _partitions_of(self, df: DataFrame) -> list[str]:
        return [
            row[0] for row in collect_small(df.select(self._partition()).distinct())
        ]

    def _manifest(self) -> Manifest:
        if not (folders := list_completed_folders(self.spark, self.path)):
            return {}
        layout, manifest = json.loads(
            read_text(self.spark, f"{folders[-1]}/{MANIFEST}")
        )
        if layout != self._layout:
            raise ValueError(
                f"{self.path} is partitioned by {layout}, not by {self._layout}."
            )
        return manifest

    def _scan(self, manifest: Manifest, partitions: Iterable[str]) -> DataFrame:
        paths = [
            f"{self.path}/{folder}/part={name}"
            for name in partitions
            for folder in manifest.get(name, [])
        ]
        return self.spark.read.schema(f"{self.schema}, _version int").parquet(
            *paths, recursiveFileLookup=True
        )

    def _newest(self, df: DataFrame, manifest: Manifest) -> DataFrame:
        if any(len(folders) > 1 for folders in manifest.values()):
            version_rank = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc("_version"))
            )
            df = df.withColumn("_recency", version_rank).where("_recency = 1")
        return df.drop("_version", "_recency")
