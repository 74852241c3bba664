"""Versioned result storage with atomic commits.

Every write goes to a new version directory, ``<name>/v<number>-<random>``, and becomes visible only once its
commit marker exists. Readers see the latest version, so a rerun replaces a result atomically, a failed run
changes nothing, and no file is ever overwritten.
"""

import datetime
import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.files import create_file, glob_paths, read_file, remove_folder
from tidemark.session import create_local_df, run_concurrently, new_scratch_path

_COMMIT_MARKER = "_PUBLISHED"
_MANIFEST_FILE = "_periods.json"
_VERSION_PATTERN = re.compile(
    rf"(?P<folder>.*/v(?P<number>\d+)-[0-9a-f]+)/{_COMMIT_MARKER}"
)
_SEGMENTS_PER_TIER = 7

# Maps each period to the (version, tier) of its segments, oldest first.
type _Pieces = dict[str, list[tuple[str, int]]]


class MissingResultError(FileNotFoundError):
    """Raised when a job requires a result that no upstream job has committed."""


@dataclass(frozen=True)
class Store:
    """Named, versioned results under a root directory on any Spark-accessible file system."""

    spark: SparkSession
    root: str
    _published: dict[str, list[str]] = field(
        default_factory=dict, compare=False, repr=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Store":
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, label))

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Store":
        """Open the store at ``root``, or create a scratch store if no path is given."""
        return cls(spark, root) if root else cls.scratch(spark, "results")

    def versions(self, name: str) -> dict[int, str]:
        """Return the committed version directories, keyed by version number in ascending order."""
        matches = filter(
            None,
            map(
                _VERSION_PATTERN.fullmatch,
                glob_paths(self.spark, f"{self.root}/{name}/v*/{_COMMIT_MARKER}"),
            ),
        )
        return dict(
            sorted((int(match["number"]), match["folder"]) for match in matches)
        )

    def has_version(self, name: str, version: int) -> bool:
        return bool(
            glob_paths(
                self.spark, f"{self.root}/{name}/v{version:06d}-*/{_COMMIT_MARKER}"
            )
        )

    def latest(self, name: str) -> str:
        """Return the directory of the latest committed version."""
        versions = self.versions(name)
        if not versions:
            raise MissingResultError(
                f"Nothing named '{name}' has been saved under {self.root}."
            )
        return versions[max(versions)]

    @contextmanager
    def new_version(self, name: str, version: int | None = None) -> Iterator[str]:
        """Yield a new version directory and commit it on success. Streams pass their batch ID as ``version``."""
        if version is None:
            version = max(self.versions(name), default=-1) + 1
        version_dir = f"{self.root}/{name}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        yield version_dir
        create_file(self.spark, f"{version_dir}/{_COMMIT_MARKER}")
        self.published_here(name).append(version_dir)

    def published_here(self, name: str) -> list[str]:
        """Return the version directories committed by this instance, oldest first."""
        return self._published.setdefault(name, [])

    def write(self, name: str, df: DataFrame, version: int | None = None) -> DataFrame:
        """Commit ``df`` as a Parquet table and return a DataFrame that reads the written files."""
        with self.new_version(name, version) as version_dir:
            df.write.parquet(version_dir)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def write_parts(
        self, name: str, parts: dict[str, DataFrame], version: int | None = None
    ) -> None:
        """Commit several Parquet tables atomically, as subdirectories of one version."""
        with self.new_version(name, version) as version_dir:
            writes = [
                partial(df.write.parquet, f"{version_dir}/{part}")
                for part, df in parts.items()
            ]
            run_concurrently(self.spark, writes)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.latest(name))

    def read_all(self, name: str, schema: str, part: str = "") -> DataFrame:
        """Read the union of all versions of an append-only table. ``part`` selects a subdirectory."""
        return _read_parquet_dirs(self.spark, self._parts(name, part), schema)

    def read_last(self, name: str, schema: str, part: str = "") -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there is none."""
        return _read_parquet_dirs(self.spark, self._parts(name, part)[-1:], schema)

    def _parts(self, name: str, part: str) -> list[str]:
        return [f"{version_dir}/{part}" for version_dir in self.versions(name).values()]


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per key, partitioned by a calendar ``period`` of its ``time`` column.

    An upsert writes only the changed rows, as a new segment in each affected partition, and readers take the
    latest row per key. Every eighth segment of a tier is compacted with the previous seven to limit the segment count.
    Each version has a manifest of all live segments. A row's time must not change. Without keys, the table is append-only.
    Tables that share a ``name`` are committed together, each in its own ``part`` subdirectory.
    With ``gather``, changes are rebalanced by period to avoid small files; otherwise each task writes its own files.
    """

    store: Store
    name: str
    schema: str
    keys: tuple[str, ...]
    time: str
    period: str = "month"
    part: str = "rows"
    gather: bool = True

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the dates present in ``like``."""
        manifest = self._current_pieces()
        if like is None or not manifest:
            return self._newest(manifest)
        # Safe to collect: there is at most one row per calendar date.
        period_by_date = dict(
            like.select(F.to_date(self.time), self._period).distinct().collect()
        )
        pruned_df = self._newest(
            {
                period: manifest[period]
                for period in manifest.keys() & set(period_by_date.values())
            }
        )
        date_literals = ", ".join(["NULL", *(f"DATE'{day}'" for day in period_by_date)])
        return pruned_df.where(f"to_date({self.time}) IN ({date_literals})")

    def read_since(self, start_date: datetime.date) -> DataFrame:
        """Read the current rows of the periods that begin on or after ``start_date``."""
        return self._newest(
            {
                period: segments
                for period, segments in self._current_pieces().items()
                if period >= str(start_date)
            }
        )

    def upsert(
        self,
        changes_df: DataFrame,
        version: int | None = None,
        also: Mapping["UpsertTable", DataFrame] | None = None,
        **snapshots: DataFrame,
    ) -> None:
        """Commit ``changes_df``, upserts to the tables in ``also``, and full-refresh ``snapshots`` as one version."""
        changes_by_table = {self: changes_df, **(also or {})}
        with self.store.new_version(self.name, version) as version_dir:
            writes = [
                partial(table._write, df, version_dir)
                for table, df in changes_by_table.items()
            ]
            writes += [
                partial(df.write.parquet, f"{version_dir}/{part}")
                for part, df in snapshots.items()
            ]
            run_concurrently(self.store.spark, writes)
        # Readers may still be using the previous version, so only clean up the one before it.
        committed_dirs = self.store.published_here(self.name)
        if len(committed_dirs) > 2:
            stale_paths = [f"{committed_dirs[-3]}/{part}" for part in snapshots]
            for table in changes_by_table:
                compacted = _flatten_segments(
                    table._pieces(committed_dirs[-3])
                ) - _flatten_segments(table._pieces(committed_dirs[-2]))
                stale_paths += [
                    table._path(path, period)
                    for period, old_version in compacted
                    for path in committed_dirs
                    if path.endswith(old_version)
                ]
            for path in stale_paths:
                remove_folder(self.store.spark, path)

    def superseded(self) -> list[str]:
        """List superseded segment paths. A run cleans up its own; those from earlier runs must be deleted manually."""
        segment_paths = glob_paths(
            self.store.spark, self._path(f"{self.store.root}/{self.name}/v*", "*")
        )
        live_suffixes = tuple(
            self._path(version, period)
            for period, version in _flatten_segments(self._current_pieces())
        )
        committed_dirs = tuple(self.store.versions(self.name).values())
        return [
            path
            for path in segment_paths
            if path.startswith(committed_dirs) and not path.endswith(live_suffixes)
        ]

    @property
    def _period(self) -> Column:
        return F.trunc(F.to_date(self.time), self.period).cast("string")

    def _write(self, changes_df: DataFrame, version_dir: str) -> None:
        spark = self.store.spark
        version = version_dir.rpartition("/")[2]
        manifest = self._current_pieces()
        compaction_plans = {
            period: _plan_compaction(segments) for period, segments in manifest.items()
        }
        to_compact = {
            period: manifest[period][num_retained:]
            for period, (num_retained, tier) in compaction_plans.items()
            if tier
        }
        df = changes_df.select(
            *StructType.fromDDL(self.schema).names,
            F.expr(f"{_parse_version_number(version)}L AS _version"),
        )
        if to_compact:
            affected_periods = {
                period
                for (period,) in changes_df.select(self._period).distinct().collect()
            }
            existing_df = self._stored(
                {
                    period: to_compact[period]
                    for period in affected_periods & to_compact.keys()
                }
            )
            df = self._resolved(df.union(existing_df))
        df = df.withColumn("period", self._period)
        output_df = df.hint("rebalance", "period") if self.gather else df
        output_df.write.partitionBy("period").parquet(f"{version_dir}/{self.part}")
        for path in glob_paths(spark, self._path(version_dir, "*")):
            period = path.rpartition("=")[2]
            num_retained, tier = compaction_plans.get(period, (0, 0))
            manifest[period] = [
                *manifest.get(period, [])[:num_retained],
                (version, tier),
            ]
        create_file(
            spark, f"{version_dir}/{self.part}/{_MANIFEST_FILE}", json.dumps(manifest)
        )

    def _newest(self, manifest: _Pieces) -> DataFrame:
        to_merge = {
            period: segments
            for period, segments in manifest.items()
            if self.keys and len(segments) > 1
        }
        df = self._stored(
            {
                period: segments
                for period, segments in manifest.items()
                if period not in to_merge
            }
        )
        return (
            df.union(self._resolved(self._stored(to_merge))) if to_merge else df
        ).drop("_version")

    def _resolved(self, df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*{*self.keys, self.time}).orderBy(F.desc("_version"))
        )
        return (
            df.withColumn("_age", version_rank).where("_age = 1").drop("_age")
            if self.keys
            else df
        )

    def _stored(self, manifest: _Pieces) -> DataFrame:
        paths = [
            self._path(f"{self.store.root}/{self.name}/{version}", period)
            for period, version in _flatten_segments(manifest)
        ]
        return _read_parquet_dirs(
            self.store.spark, sorted(paths), f"{self.schema}, _version bigint"
        )

    def _path(self, version_dir: str, period: str) -> str:
        return f"{version_dir}/{self.part}/period={period}"

    def _current_pieces(self) -> _Pieces:
        versions = self.store.versions(self.name)
        return self._pieces(versions[max(versions)]) if versions else {}

    def _pieces(self, version_dir: str) -> _Pieces:
        return json.loads(
            read_file(self.store.spark, f"{version_dir}/{self.part}/{_MANIFEST_FILE}")
        )


def write_lines(spark: SparkSession, path: str, lines: Sequence[str]) -> None:
    """Write a short list of lines to a single text file, preserving order."""
    create_local_df(spark, [(line,) for line in lines], "value string").write.text(path)


def read_lines(spark: SparkSession, path: str) -> list[str]:
    return [
        line
        for (text,) in spark.read.text(path, wholetext=True).collect()
        for line in text.splitlines()
    ]


def _read_parquet_dirs(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_df(spark, [], schema)
    )


def _flatten_segments(manifest: _Pieces) -> set[tuple[str, str]]:
    return {
        (period, version)
        for period, segments in manifest.items()
        for version, _ in segments
    }


def _parse_version_number(version: str) -> int:
    return int(version.removeprefix("v").partition("-")[0])


def _plan_compaction(segments: list[tuple[str, int]]) -> tuple[int, int]:
    """Return how many of a partition's segments the next write leaves uncompacted, and the new segment's tier."""
    num_retained, tier = len(segments), 0
    while (
        num_retained >= _SEGMENTS_PER_TIER
        and segments[num_retained - _SEGMENTS_PER_TIER][1] == tier
    ):
        num_retained = num_retained - _SEGMENTS_PER_TIER
        tier = tier + 1
    return num_retained, tier
