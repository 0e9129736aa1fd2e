"""Versioned job outputs on plain Parquet with atomic commits.

Each run writes `<location>/<table>/version=<n>` and then creates a commit marker in `<location>/_versions`.
Readers only see committed versions, so an interrupted run has no effect and a rerun replaces all tables atomically.
A version appends to the previous versions, overwrites them all, or compacts some of them into one.
Each location supports a single writer and at most one concurrent compaction.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetlife.errors import InputError, UsageError
from fleetlife.session import run_concurrently
from fleetlife.storage import (
    register_owned_dir,
    create_file,
    exists,
    list_names,
    remove_if_owned,
    require_input,
)

_VERSIONED_NAME_PATTERN = re.compile(r"version=([0-9]+)|([0-9]{9})\..+")


@dataclass(frozen=True)
class OutputVersion:
    """The tables written by one run, covering the version range `first` to `last` inclusive."""

    spark: SparkSession
    location: str
    number: int
    first: int
    last: int

    def path(self, table: str) -> str:
        """Return the table's Parquet directory for this version."""
        return f"{self.location}/{table}/version={self.number}"

    def has(self, table: str) -> bool:
        """Return whether this version contains the table."""
        return exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        """Read a table from this version."""
        require_input(self.spark, self.path(table))
        return self.spark.read.parquet(self.path(table))

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back, so that downstream steps don't recompute it."""
        df.write.partitionBy(*partition_by).parquet(
            register_owned_dir(self.spark, self.path(table))
        )
        return self.spark.read.schema(df.schema).parquet(self.path(table))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        write_tasks = (partial(self.write, table, df) for table, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))


@dataclass(frozen=True)
class JobOutput:
    """The versioned output location of a job."""

    spark: SparkSession
    location: str

    @contextmanager
    def publish(self, *, replaces: bool = True) -> Iterator[OutputVersion]:
        """Yield a new version and commit it if the block exits without an error.

        With `replaces=False` it appends to the previous versions; use `read_all` to read them together.
        """
        number = self._claim_number()
        state = "replaces" if replaces else "adds"
        yield self._version(number, state)
        self._mark(number, state)

    @contextmanager
    def fold(self, versions: Sequence[OutputVersion]) -> Iterator[OutputVersion]:
        """Yield a version that compacts consecutive active versions, leaving concurrent commits unaffected."""
        number = self._claim_number()
        state = f"folds-{versions[0].first}-{versions[-1].last}"
        self._mark(number, "folding")
        yield self._version(number, state)
        self._mark(number, state)

    def live_versions(self) -> list[OutputVersion]:
        """Return the active (committed and not superseded) versions, ordered from oldest data to newest."""
        return _get_active_versions(self._finished(self._markers()))

    def required_versions(self) -> list[OutputVersion]:
        """Return the active versions, or raise `InputError` if there are none."""
        if versions := self.live_versions():
            return versions
        raise InputError(f"no finished output at {self.location}")

    def latest(self) -> OutputVersion:
        """Return the latest active version."""
        return self.required_versions()[-1]

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest active version."""
        return self.latest().read(table)

    def read_all(self, table: str) -> DataFrame:
        """Read a table across all active versions, including the `version` partition column."""
        paths = [version.path(table) for version in self.required_versions()]
        return self.spark.read.option("basePath", f"{self.location}/{table}").parquet(
            *paths
        )

    def tables(self) -> list[str]:
        """List the names of the tables present in any version."""
        names = sorted(list_names(self.spark, self.location))
        return [
            name
            for name in names
            if exists(self.spark, f"{self.location}/{name}/version=*")
        ]

    def obsolete_paths(self, retain: int = 1) -> list[str]:
        """List the directories, then the markers, not needed to read the output as of its last `retain` versions.

        An uncommitted write or compaction is considered abandoned once a later one of the same kind has committed.
        """
        if retain < 1:
            raise UsageError("at least one version must be retained")
        markers = self._markers()
        committed = self._finished(markers)
        retained = {
            version.number
            for offset in range(retain)
            for version in _get_active_versions(committed[offset:])
        }
        compactions = {number for number, state in markers if state == "folding"}
        latest_by_kind = {
            version.number in compactions: version.number
            for version in reversed(committed)
        }
        obsolete = {
            number
            for number, _ in markers
            if number <= latest_by_kind.get(number in compactions, 0)
        } - retained
        directories = (
            [f"{self.location}/{name}" for name in (*self.tables(), "_versions")]
            if obsolete
            else []
        )
        return [
            f"{directory}/{name}"
            for directory in directories
            for name in list_names(self.spark, directory)
            if (match := _VERSIONED_NAME_PATTERN.fullmatch(name))
            and int(match[1] or match[2]) in obsolete
        ]

    def discard_obsolete(self, retain: int = 1) -> list[str]:
        """Delete the obsolete paths created by this process and return the remaining obsolete paths."""
        return [
            path
            for path in self.obsolete_paths(retain)
            if not remove_if_owned(self.spark, path)
        ]

    def _markers(self) -> list[tuple[int, str]]:
        """Return (version number, state) for each marker, newest first."""
        parts = (
            name.partition(".")
            for name in list_names(self.spark, f"{self.location}/_versions")
        )
        return [(int(number), state) for number, _, state in parts if number.isdigit()]

    def _mark(self, number: int, state: str) -> None:
        create_file(self.spark, f"{self.location}/_versions/{number:09d}.{state}")

    def _claim_number(self) -> int:
        number = max((number for number, _ in self._markers()), default=0) + 1
        try:
            self._mark(number, "started")
        except FileExistsError:
            return self._claim_number()
        return number

    def _finished(self, markers: Sequence[tuple[int, str]]) -> list[OutputVersion]:
        return [
            self._version(number, state)
            for number, state in markers
            if state not in ("started", "folding")
        ]

    def _version(self, number: int, state: str) -> OutputVersion:
        first, last = {"adds": (number, number), "replaces": (0, number)}.get(
            state
        ) or map(int, state.split("-")[1:])
        return OutputVersion(self.spark, self.location, number, first, last)


def _get_active_versions(committed: Sequence[OutputVersion]) -> list[OutputVersion]:
    active: list[OutputVersion] = []
    for version in sorted(
        committed, key=lambda version: (-version.last, version.first, -version.number)
    ):
        if not active or version.last < active[-1].first:
            active.append(version)
    return active[::-1]
