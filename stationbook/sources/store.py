"""A directory of Parquet datasets with atomic multi-dataset commits.

Plain Parquet directories cannot be updated safely: an overwrite breaks readers, a failed append
leaves partial output, and nothing ties a job's outputs to its progress. A store solves this with
a minimal transaction log::

    <root>/<dataset>/part=<unique>/   ordinary Parquet, immutable once written
    <root>/_commits/<version>.json    the parts that make up each dataset, and progress markers
    <root>/_folds/<part>.json         compaction record replacing this part and some later ones

A write has no visible effect until its commit file exists. Parts are deleted only on request, so
readers keep the snapshot they opened. A store supports one writer at a time. Compaction (``fold``)
changes no logical rows and needs no commit, so it can run concurrently with that writer.
"""

from __future__ import annotations

import dataclasses
import json
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationbook.session import map_concurrently
from stationbook.sources import files

# Maximum parts per dataset. Limits commit file size and small-file buildup from streaming writes.
MAX_PARTS = 24


class ConcurrentWriteError(RuntimeError):
    """Another writer committed since this snapshot was opened. No changes were applied."""


@dataclass(frozen=True)
class Dataset:
    """A dataset's schema and file layout. ``merge`` reduces the rows of parts being compacted."""

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    # Filtered scans skip whole Parquet pages, so small pages suit key lookups on sorted data.
    page_rows: int = 20_000
    # Repartitions the input to ``merge``, given the DataFrame and its row count.
    gather: Callable[[DataFrame, int], DataFrame] | None = None


class Part(NamedTuple):
    """The output directory of a single write."""

    name: str
    rows: int


@dataclass(frozen=True)
class Store:
    """A snapshot of a store. Changes return a new snapshot, which ``commit`` makes current."""

    spark: SparkSession
    root: str
    version: int = 0
    parts: Mapping[str, tuple[Part, ...]] = field(default_factory=dict)
    marks: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, root: str, version: int | None = None) -> Store:
        """Load the latest snapshot or an earlier ``version``. A store with no commits is empty."""
        root = root.rstrip("/")
        version = _find_latest_version(spark, root) if version is None else version
        if version == 0:
            return cls(spark, root)
        manifest = json.loads(files.read_text(spark, _commit_file_path(root, version)))
        parts = {
            name: tuple(Part(*p) for p in entries)
            for name, entries in manifest["parts"].items()
        }
        return cls(spark, root, version, parts, manifest["marks"])._folded()

    def has(self, dataset: Dataset) -> bool:
        """Return whether the dataset exists, even if it is empty."""
        return dataset.name in self.parts

    def parts_of(self, dataset: Dataset) -> tuple[Part, ...]:
        """Return the dataset's parts, oldest first."""
        return self.parts.get(dataset.name, ())

    def row_count(self, dataset: Dataset) -> int:
        """Return the total row count of the dataset's parts from metadata, without a scan."""
        return sum(part.rows for part in self.parts_of(dataset))

    def path_of(self, name: str, part: Part) -> str:
        """Return the path to a part of the named dataset."""
        return f"{self.root}/{name}/{part.name}"

    def read(self, dataset: Dataset, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read the whole dataset, or only the given ``parts``."""
        selected_parts = self.parts_of(dataset) if parts is None else parts
        reader = self.spark.read.schema(dataset.schema)
        if selected_parts:
            reader = reader.option("basePath", f"{self.root}/{dataset.name}")
        return reader.parquet(
            *(self.path_of(dataset.name, part) for part in selected_parts)
        ).drop("part")

    def last_appended(self, dataset: Dataset) -> DataFrame:
        """Read the rows from the dataset's most recent write."""
        return self.read(dataset, self.parts_of(dataset)[-1:])

    def append(self, dataset_dfs: Mapping[Dataset, DataFrame]) -> Store:
        """Append rows to each dataset, creating it if needed. Missing columns become null."""

        def append_part(dataset: Dataset) -> tuple[str, tuple[Part, ...]]:
            existing_parts = self._make_room(dataset)
            return dataset.name, (
                *existing_parts,
                self._write(dataset, dataset_dfs[dataset]),
            )

        return self._with_parts(
            dict(map_concurrently(self.spark, append_part, dataset_dfs))
        )

    def replace(self, dataset_dfs: Mapping[Dataset, DataFrame]) -> Store:
        """Overwrite each dataset with the given rows."""
        return self.emptied(*dataset_dfs).append(dataset_dfs)

    def emptied(self, *datasets: Dataset) -> Store:
        """Return a snapshot with the given datasets truncated, or created empty if missing."""
        return self._with_parts({dataset.name: () for dataset in datasets})

    def replace_folder(self, name: str, write_fn: Callable[[str], None]) -> Store:
        """Replace a non-table artifact, such as a model, by calling ``write_fn`` on a new path."""
        part = Part(_new_part_name(), rows=0)
        write_fn(self.path_of(name, part))
        return self._with_parts({name: (part,)})

    def folder(self, name: str) -> str | None:
        """Return the path last written by ``replace_folder`` for ``name``, if any."""
        return self.path_of(name, *self.parts[name]) if name in self.parts else None

    def mark(self, **marks: Any) -> Store:
        """Attach JSON metadata, such as an input offset, to be committed with the data."""
        return dataclasses.replace(self, marks={**self.marks, **marks})

    def commit(self) -> Store:
        """Atomically make all pending changes visible to readers."""
        version = self.version + 1
        manifest = json.dumps({"parts": self.parts, "marks": self.marks})
        try:
            files.create_text_atomically(
                self.spark, _commit_file_path(self.root, version), manifest
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} already has version {version}"
            ) from error
        return dataclasses.replace(self, version=version)

    def publish(self, dataset: Dataset, rows: DataFrame) -> DataFrame:
        """Overwrite a dataset with ``rows``, commit, and read it back."""
        return self.replace({dataset: rows}).commit().read(dataset)

    def fold(self, dataset: Dataset) -> Store:
        """Compact a dataset's committed parts into one, used by readers that open the store later.

        The writer may concurrently compact some of the same parts, so the dataset must
        deduplicate rows that are stored twice.
        """
        parts = self._filled_parts(dataset.name)
        if len(parts) < 2:
            return self
        merged_part = self._write(
            dataset, dataset.merge(self._read_to_merge(dataset, parts))
        )
        record = {
            "dataset": dataset.name,
            "version": self.version,
            "old": parts,
            "new": merged_part,
        }
        try:
            files.create_text_atomically(
                self.spark, self._fold_file(parts[0].name), json.dumps(record)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{dataset.name} was folded meanwhile"
            ) from error
        return self._with_parts({dataset.name: (merged_part,)})

    def free_folded(self) -> list[str]:
        """Delete parts replaced by compaction. Call this only after their readers have finished.

        Only parts written by this run are deleted. Return the paths of those that remain.
        """
        compactions = (self._fold_record(name) for name in self._folded_names())
        replaced_paths = {
            self.path_of(c["dataset"], Part(*p)) for c in compactions for p in c["old"]
        }
        unused_paths = (
            path for path in self.unused_folders() if path in replaced_paths
        )
        return [
            path for path in unused_paths if not files.remove_if_owned(self.spark, path)
        ]

    def unused_folders(self) -> list[str]:
        """List part paths unreferenced by this snapshot, for a retention job to expire by age."""
        return [
            f"{self.root}/{name}/{part_name}"
            for name, parts in self.parts.items()
            for part_name in sorted(files.list_names(self.spark, f"{self.root}/{name}"))
            if part_name not in {part.name for part in parts}
        ]

    def _folded(self) -> Store:
        """Return this snapshot with all compactions of this or earlier versions applied."""
        store = self
        compacted_names = self._folded_names()
        for name in self.parts:
            while (parts := store._filled_parts(name)) and parts[
                0
            ].name in compacted_names:
                compaction = self._fold_record(parts[0].name)
                if compaction["version"] > self.version:
                    break
                newer_parts = (
                    part for part in parts if list(part) not in compaction["old"]
                )
                store = store._with_parts(
                    {name: (Part(*compaction["new"]), *newer_parts)}
                )
        return store

    def _folded_names(self) -> set[str]:
        file_names = files.list_names(self.spark, f"{self.root}/_folds")
        return {
            name.removesuffix(".json") for name in file_names if name.endswith(".json")
        }

    def _fold_record(self, part_name: str) -> dict[str, Any]:
        return json.loads(files.read_text(self.spark, self._fold_file(part_name)))

    def _fold_file(self, part_name: str) -> str:
        return f"{self.root}/_folds/{part_name}.json"

    def _filled_parts(self, name: str) -> tuple[Part, ...]:
        return tuple(part for part in self.parts.get(name, ()) if part.rows)

    def _with_parts(self, updated_parts: Mapping[str, tuple[Part, ...]]) -> Store:
        return dataclasses.replace(self, parts={**self.parts, **updated_parts})

    def _make_room(self, dataset: Dataset) -> tuple[Part, ...]:
        """Return the dataset's non-empty parts, compacting newer ones if ``MAX_PARTS`` is reached.

        A part is rewritten only along with newer parts totaling at least as many rows, which
        keeps write amplification logarithmic.
        """
        parts = self._filled_parts(dataset.name)
        if len(parts) < MAX_PARTS:
            return parts
        sizes = [part.rows for part in parts]
        candidates = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        start = next(candidates, len(parts) - 2)
        rows = self._read_to_merge(dataset, parts[start:])
        return *parts[:start], self._write(
            dataset, dataset.merge(rows) if dataset.merge else rows
        )

    def _read_to_merge(self, dataset: Dataset, parts: Sequence[Part]) -> DataFrame:
        rows = self.read(dataset, parts)
        return (
            dataset.gather(rows, sum(part.rows for part in parts))
            if dataset.gather
            else rows
        )

    def _write(self, dataset: Dataset, rows: DataFrame) -> Part:
        name = _new_part_name()
        observation = Observation()
        rows = rows.to(StructType.fromDDL(dataset.schema))
        rows = rows.observe(observation, F.count("*").alias("rows"))
        if dataset.sort_by:
            rows = rows.sortWithinPartitions(*dataset.partition_by, *dataset.sort_by)
        writer = rows.write.option("parquet.page.row.count.limit", dataset.page_rows)
        writer.partitionBy(*dataset.partition_by).parquet(
            f"{self.root}/{dataset.name}/{name}"
        )
        return Part(name, observation.get["rows"])


def _commit_file_path(root: str, version: int) -> str:
    return f"{root}/_commits/{version:012d}.json"


def _find_latest_version(spark: SparkSession, root: str) -> int:
    """Binary-search the contiguous versions for the latest, to avoid listing a large commit log."""

    def is_missing(version: int) -> bool:
        return not files.exists(spark, _commit_file_path(root, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing)


def _new_part_name() -> str:
    return f"part={files.generate_unique_name()}"
