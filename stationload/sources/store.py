"""Versioned outputs with atomic commits, on any file system that Spark can write to.

An output is a folder of regular Spark datasets plus numbered JSON manifests in `_versions`. The
latest manifest lists the current datasets. Jobs write new datasets and then a single manifest, so
a failure at any point leaves the previous version readable, and multiple parts (a model and its
auxiliary tables, or counts and their source ids) are committed together. Each output supports one
writer at a time.

Nothing is overwritten or deleted. `superseded` lists the folders that can be cleaned up.
"""

import copy
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationload.operators.concurrency import run_concurrently
from stationload.sources import files

ROWS_PART = "rows"
_SECTION_COLUMN = "section"
_SMALL_FOLDER_BYTES = 1 << 30
_MAX_SMALL_FOLDERS = 32


class MissingOutputError(FileNotFoundError):
    """Raised when a stored output does not exist or is missing files."""


@dataclass
class Snapshot:
    """A single version of an output.

    `parts` maps each part to its schema and folders. Each folder has a size in bytes and belongs to
    a section (a logical partition, such as a date), so reads and writes can skip other sections.
    """

    spark: SparkSession
    root: str
    version: int = 0
    parts: dict[str, dict] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)

    def _entries(self, part: str, sections: Iterable[str] | None = None) -> list[dict]:
        section_filter = None if sections is None else set(sections)
        entries = self.parts.get(part, {}).get("folders", [])
        return [
            entry
            for entry in entries
            if section_filter is None or entry[_SECTION_COLUMN] in section_filter
        ]

    def sections(self, part: str = ROWS_PART) -> list[str]:
        """Return the sorted sections of a part that contain data."""
        return sorted({entry[_SECTION_COLUMN] for entry in self._entries(part)})

    def folders(
        self, part: str = ROWS_PART, sections: Iterable[str] | None = None
    ) -> list[str]:
        """Return a part's current folders after validating their sizes against the manifest."""
        return self._checked(part, self._entries(part, sections))

    def read(
        self, part: str = ROWS_PART, sections: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a Parquet part, or the given sections of it, using its stored schema."""
        if part not in self.parts:
            raise MissingOutputError(
                f"{self.root} has no '{part}', only {sorted(self.parts)}"
            )
        return self._read(part, self._entries(part, sections))

    def _checked(self, part: str, entries: list[dict]) -> list[str]:
        expected_sizes = {entry["path"]: entry["bytes"] for entry in entries}
        if files.sizes(self.spark, self.root, list(expected_sizes)) != expected_sizes:
            raise MissingOutputError(
                f"{self.root} is incomplete: '{part}' has lost files"
            )
        return [f"{self.root}/{path}" for path in expected_sizes]

    def _read(self, part: str, entries: list[dict]) -> DataFrame:
        schema = StructType.fromDDL(self.parts[part]["schema"])
        return self.spark.read.schema(schema).parquet(*self._checked(part, entries))

    def is_complete(self) -> bool:
        """Return whether this version was committed and all of its files still exist."""
        try:
            for part in self.parts:
                self.folders(part)
        except MissingOutputError:
            return False
        return self.version > 0

    def superseded(self) -> list[str]:
        """Return existing folders referenced by earlier versions but not by this one."""
        previous_paths = set()
        for version in range(1, self.version):
            previous_paths.update(
                _load_snapshot(self.spark, self.root, version).contents()
            )
        size_by_path = files.sizes(
            self.spark, self.root, sorted(previous_paths.difference(self.contents()))
        )
        return [
            f"{self.root}/{path}"
            for path, size in size_by_path.items()
            if size is not None
        ]

    def contents(self) -> list[str]:
        """Return the relative paths of all folders. Paths are unique to each write."""
        return sorted(
            entry["path"] for part in self.parts for entry in self._entries(part)
        )

    def amend(self) -> "Draft":
        """Start a draft of the next version based on this snapshot."""
        parts, properties = copy.deepcopy((self.parts, self.properties))
        return Draft(self.spark, self.root, self.version + 1, parts, properties)


@dataclass
class Draft(Snapshot):
    """The uncommitted next version of an output. Changes are not visible until `commit`."""

    # Relative paths of the folders written by this draft.
    written: list[str] = field(default_factory=list)

    def _record(
        self, part: str, sections: dict[str, str], rows: DataFrame | None
    ) -> None:
        self.written.extend(sections)
        part_metadata = self.parts.setdefault(part, {"folders": []})
        if rows is not None:
            part_metadata["schema"] = rows.schema.simpleString()
        for path, size in files.sizes(self.spark, self.root, list(sections)).items():
            part_metadata["folders"].append(
                {"path": path, _SECTION_COLUMN: sections[path], "bytes": size}
            )

    def _new_path(self, part: str) -> str:
        return f"{part}/v{self.version}-{uuid.uuid4().hex[:12]}"

    def save(self, part: str, write_fn: Callable[[str], None]) -> None:
        """Add a folder written by `write_fn` in a custom format, such as a model or JSON."""
        path = self._new_path(part)
        write_fn(f"{self.root}/{path}")
        self._record(part, {path: ""}, None)

    def add(self, rows: DataFrame, part: str = ROWS_PART, section: str = "") -> None:
        """Append rows to one section of a part."""
        path = self._new_path(part)
        rows.write.parquet(f"{self.root}/{path}")
        self._record(part, {path: section}, rows)

    def add_parts(self, parts: Mapping[str, DataFrame]) -> None:
        """Append rows to multiple parts concurrently."""
        run_concurrently(
            self.spark, *(partial(self.add, rows, part) for part, rows in parts.items())
        )

    def add_by_section(
        self, rows: DataFrame, section: Column, part: str = ROWS_PART
    ) -> None:
        """Append rows partitioned by `section`. Large sections are split across multiple tasks."""
        path = self._new_path(part)
        rebalanced_df = rows.withColumn(_SECTION_COLUMN, section).hint(
            "rebalance", _SECTION_COLUMN
        )
        rebalanced_df.write.partitionBy(_SECTION_COLUMN).parquet(f"{self.root}/{path}")
        section_by_path = {
            f"{path}/{name}": name.removeprefix(f"{_SECTION_COLUMN}=")
            for name in sorted(
                files.iter_names(
                    self.spark, f"{self.root}/{path}", f"{_SECTION_COLUMN}=*"
                )
            )
        }
        self._record(part, section_by_path, rows)

    def drop(
        self, part: str = ROWS_PART, sections: Iterable[str] | None = None
    ) -> None:
        """Remove a part's rows, or only those in the given sections, from this version."""
        self._forget(part, self._entries(part, sections))

    def compact(self, part: str = ROWS_PART) -> None:
        """Compact sections that exceed the small-folder limit. Large folders are never rewritten."""
        for section in self.sections(part):
            small_entries = [
                e
                for e in self._entries(part, [section])
                if e["bytes"] < _SMALL_FOLDER_BYTES
            ]
            if len(small_entries) > _MAX_SMALL_FOLDERS:
                self.add(
                    self._read(part, small_entries).hint("rebalance"), part, section
                )
                self._forget(part, small_entries)

    def _forget(self, part: str, entries: list[dict]) -> None:
        for entry in entries:
            self.parts[part]["folders"].remove(entry)

    def commit(self, **properties) -> Snapshot:
        """Commit this draft as the current version, adding or updating the given JSON properties."""
        manifest = {
            "parts": self.parts,
            "properties": {**self.properties, **properties},
        }
        manifest_json = json.dumps(manifest, indent=1)
        files.create_text_file(
            self.spark, _manifest_path(self.root, self.version), manifest_json
        )
        return Snapshot(
            self.spark, self.root, self.version, **json.loads(manifest_json)
        )


def _manifest_path(root: str, version: int) -> str:
    return f"{root}/_versions/{version:010d}.json"


def _load_snapshot(spark: SparkSession, root: str, version: int) -> Snapshot:
    manifest = json.loads(files.read_text(spark, _manifest_path(root, version)))
    return Snapshot(spark, root, version, **manifest)


def latest(spark: SparkSession, root: str) -> Snapshot:
    """Return the latest snapshot of an output, or an empty version 0 if none exists.

    Versions are contiguous, so an exponential search finds the latest without listing them all.
    """

    def is_missing(version: int) -> bool:
        return not files.exists(spark, _manifest_path(root, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    latest_version = bisect_left(
        range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
    )
    return (
        _load_snapshot(spark, root, latest_version)
        if latest_version
        else Snapshot(spark, root)
    )


def require_snapshot(
    spark: SparkSession, root: str, description: str = "table"
) -> Snapshot:
    """Return the latest snapshot of an upstream output. Raise MissingOutputError if none exists."""
    snapshot = latest(spark, root)
    if not snapshot.version:
        raise MissingOutputError(f"There is no {description} at {root}")
    return snapshot


def begin_overwrite(spark: SparkSession, root: str) -> Draft:
    """Start an empty draft that inherits nothing from earlier versions."""
    return Draft(spark, root, latest(spark, root).version + 1)


def replace(rows: DataFrame, root: str, **properties) -> Snapshot:
    """Replace an entire single-part output with the given rows."""
    draft = begin_overwrite(rows.sparkSession, root)
    draft.add(rows)
    return draft.commit(**properties)
