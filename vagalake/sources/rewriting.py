"""In-place rewrites of day partitions, using optimistic concurrency control.

A rewrite does not block writers while computing its output. It stages the output with a manifest of the source files,
and checks each partition's current files against the manifest before publishing:

- **Reloaded.** Another write overwrote the partition. Its data is newer, so the partition is skipped.
- **Added to.** All source files remain and more were appended. The partition is skipped, then recomputed from all files.
- **Unchanged.** The partition is published.
- **Half replaced.** Publishing was interrupted and source files are missing. The partition is republished, along with
  the rows of any files appended since.

Other jobs can therefore write to a dataset while a rewrite is computing, or between an interruption and the restart.
From the conflict check until publishing completes, a lease (:mod:`vagalake.sources.leases`) blocks the lake's writers.
A second lease serializes rewrites of the same dataset. If either is lost, the rewrite aborts before its next step and
leaves its output staged, as after any interruption. External programs must not write to a partition being published.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, replace
from datetime import date
from enum import Enum, auto
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame

from vagalake.days import Days
from vagalake.session import run_concurrently
from vagalake.sources.datasets import DAY_COLUMNS, Dataset
from vagalake.sources.files import FILE_PREFIX, WHOLE_PARTITION, Folder
from vagalake.sources.lake import Lake, group_files_by_day
from vagalake.sources.leases import AccessMode, Lease, lease

# Staging directory inside the dataset. Readers ignore names that start with an underscore.
STAGING_DIR = "_rewrite"
MANIFEST = "_manifest.json"
PUBLISHED = "_published.json"
ATTEMPTS = 5

Transform = Callable[[DataFrame], DataFrame]


class RewriteConflictError(RuntimeError):
    """Concurrent writes conflicted with every rewrite attempt. The affected partitions keep the other jobs' data."""


class DayState(Enum):
    RELOADED = auto()
    ADDED_TO = auto()
    UNCHANGED = auto()
    HALF_REPLACED = auto()


@dataclass(frozen=True)
class Manifest:
    """Describes the staged output of a rewrite.

    Attributes:
        prefix: name prefix of the published files.
        sources: source files by ISO date, relative to the dataset. Spark never reuses a file name.
        parts: directories containing the staged rows, relative to the dataset.
    """

    prefix: str
    sources: dict[str, list[str]]
    parts: list[str]

    @classmethod
    def load(cls, staging: Folder) -> Manifest | None:
        return (
            cls(**json.loads(staging.read_text(MANIFEST)))
            if (staging / MANIFEST).exists()
            else None
        )

    def save(self, staging: Folder) -> Manifest:
        staging.write_text(MANIFEST, json.dumps(asdict(self)))
        return self

    @property
    def days(self) -> Days:
        return Days.of(map(date.fromisoformat, self.sources))

    def unknown(self, day: date, files: Iterable[str]) -> list[str]:
        """Return the day's files that this rewrite neither read nor published."""
        source_files = set(self.sources[str(day)])
        return [
            name
            for name in files
            if name not in source_files and not _has_file_prefix(name, self.prefix)
        ]

    def state(self, day: date, files: Collection[str]) -> DayState:
        """Classify a day partition by comparing its current files with the manifest."""
        untracked_files = self.unknown(day, files)
        if any(_has_file_prefix(name, WHOLE_PARTITION) for name in untracked_files):
            return DayState.RELOADED
        if not set(self.sources[str(day)]) <= set(files) or any(
            _has_file_prefix(name, self.prefix) for name in files
        ):
            return DayState.HALF_REPLACED
        return DayState.ADDED_TO if untracked_files else DayState.UNCHANGED


def rewrite_days(
    lake: Lake,
    dataset: Dataset,
    days: Days,
    transform: Transform,
    layout: Transform | None = None,
    rows_per_file: int = 0,
) -> None:
    """Apply ``transform`` in place to the partitions for ``days``, including undeclared columns. Others are untouched.

    ``layout`` distributes the output across the write tasks, and ``rows_per_file`` caps the rows in each file.
    A partition that loses all its rows keeps one empty file and counts as not stored. Concurrently modified partitions
    are retried; after ``ATTEMPTS`` attempts, :class:`RewriteConflictError` reports those that still conflict.
    """
    if not days:
        return recover_rewrite(lake, dataset)
    with lease(lake.folder(dataset), AccessMode.REWRITE) as rewrite_lease:
        _finish_pending_rewrite(lake, dataset, rewrite_lease)
        for _ in range(ATTEMPTS):
            if days:
                days = _attempt_rewrite(
                    lake, dataset, rewrite_lease, days, transform, layout, rows_per_file
                )
    if days:
        raise RewriteConflictError(
            f"{dataset} kept changing on {days}; rewrite those days once they are complete."
        )


def recover_rewrite(lake: Lake, dataset: Dataset) -> None:
    """Publish the still-valid output of an interrupted rewrite, then overwrite its leftover staged data.

    Rows written since the interruption are preserved but not transformed, so rerun the interrupted job.
    Blocks if a rewrite is still running.
    """
    if (lake.folder(dataset) / STAGING_DIR).exists():
        with lease(lake.folder(dataset), AccessMode.REWRITE) as rewrite_lease:
            _finish_pending_rewrite(lake, dataset, rewrite_lease)


def _finish_pending_rewrite(lake: Lake, dataset: Dataset, rewrite_lease: Lease) -> None:
    staging = lake.folder(dataset) / STAGING_DIR
    if manifest := Manifest.load(staging):
        _publish(lake, dataset, rewrite_lease, manifest)
    if staging.exists():
        rewrite_lease.confirm()
        with staging.holding(lake.read(dataset, Days()), DAY_COLUMNS):
            rewrite_lease.confirm()


def _attempt_rewrite(
    lake: Lake,
    dataset: Dataset,
    rewrite_lease: Lease,
    days: Days,
    transform: Transform,
    layout: Transform | None,
    rows_per_file: int,
) -> Days:
    """Rewrite ``days`` from their current file listing, and return the days with write conflicts."""
    source_df = lake.read_all_columns(dataset, days, day_type="string")
    sources = {
        str(day): paths
        for day, paths in group_files_by_day(source_df).items()
        if day in days
    }
    transformed_df = transform(source_df)
    rewrite_lease.confirm()
    with (lake.folder(dataset) / STAGING_DIR).holding(
        transformed_df, DAY_COLUMNS
    ) as staging:
        rewrite_lease.confirm()
        manifest = Manifest(
            f"part-rewritten-{uuid.uuid4().hex[:12]}", sources, [STAGING_DIR]
        ).save(staging)
        return _publish(lake, dataset, rewrite_lease, manifest, layout, rows_per_file)


def _publish(
    lake: Lake,
    dataset: Dataset,
    rewrite_lease: Lease,
    manifest: Manifest,
    layout: Transform | None = None,
    rows_per_file: int = 0,
) -> Days:
    """Overwrite the days for which the manifest is still valid, and return the conflicting days. Safe to retry."""
    target = lake.folder(dataset)
    with lease(target, AccessMode.PUBLISH) as publish_lease:

        def confirm_leases() -> None:
            rewrite_lease.confirm()
            publish_lease.confirm()

        confirm_leases()
        files = lake.day_files(dataset, manifest.days)
        states = {day: manifest.state(day, files.get(day, ())) for day in manifest.days}
        valid_days = Days.of(
            day
            for day, state in states.items()
            if state in (DayState.UNCHANGED, DayState.HALF_REPLACED)
        )
        if added_files := {
            day: paths
            for day in valid_days
            if (paths := manifest.unknown(day, files.get(day, ())))
        }:
            manifest = _stage_added_files(target, manifest, added_files)
            confirm_leases()
            manifest.save(target / STAGING_DIR)
        if valid_days:
            _replace_days(
                lake,
                dataset,
                manifest,
                valid_days,
                layout,
                rows_per_file,
                confirm_leases,
            )
        confirm_leases()
        (target / STAGING_DIR).move(MANIFEST, target / STAGING_DIR, PUBLISHED)
    return manifest.days - valid_days


def _replace_days(
    lake: Lake,
    dataset: Dataset,
    manifest: Manifest,
    days: Days,
    layout: Transform | None,
    rows_per_file: int,
    confirm_leases: Callable[[], None],
) -> None:
    target = lake.folder(dataset)
    staged_datasets = [
        replace(dataset, name=f"{dataset.name}/{part_dir}")
        for part_dir in manifest.parts
    ]
    staged_dfs = [
        lake.read_all_columns(staged_dataset, days, day_type="string")
        for staged_dataset in staged_datasets
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), staged_dfs
    )
    options = {FILE_PREFIX: manifest.prefix}
    output_df = layout(combined_df) if layout and len(staged_dfs) == 1 else combined_df
    writer = output_df.write.options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=rows_per_file, **options
    )
    confirm_leases()
    writer.parquet(target.path, "overwrite", list(DAY_COLUMNS))

    def write_empty_partition(folder: str) -> None:
        confirm_leases()
        combined_df.drop(*DAY_COLUMNS).limit(0).write.options(**options).parquet(
            (target / folder).path, "overwrite"
        )

    source_dirs = _get_parent_dirs(
        chain.from_iterable(manifest.sources[str(day)] for day in days)
    )
    written_dirs = _get_parent_dirs(
        chain.from_iterable(
            paths for df in staged_dfs for paths in group_files_by_day(df).values()
        )
    )
    run_concurrently(lake.spark, write_empty_partition, source_dirs - written_dirs)


def _stage_added_files(
    target: Folder, manifest: Manifest, added_files: dict[date, list[str]]
) -> Manifest:
    """Stage rows appended to partially replaced partitions, so the overwrite does not lose them."""
    part_dir = f"{STAGING_DIR}/_added-{uuid.uuid4().hex[:12]}"
    paths = [(target / name).path for name in chain(*added_files.values())]
    data_schema = (
        target.spark.read.options(mergeSchema=True).parquet(*paths).schema.toDDL()
    )
    schema = ", ".join([data_schema, *(f"{name} string" for name in DAY_COLUMNS)])
    target.read(schema, list(chain(*added_files.values()))).write.parquet(
        (target / part_dir).path, partitionBy=list(DAY_COLUMNS)
    )
    sources = manifest.sources | {
        str(day): manifest.sources[str(day)] + files
        for day, files in added_files.items()
    }
    return replace(manifest, sources=sources, parts=[*manifest.parts, part_dir])


def _get_parent_dirs(paths: Iterable[str]) -> set[str]:
    return {path.rpartition("/")[0] for path in paths}


def _has_file_prefix(name: str, prefix: str) -> bool:
    return name.rpartition("/")[2].startswith(f"{prefix}-")
