"""Column-wise suffix array construction for string collections using the Burrows-Wheeler transform (BWT).

Implements the BCR algorithm with the longest common prefix (LCP) extension (Bauer, Cox and Rosone, 2013; Cox,
Garofalo, Rosone and Sciortino, 2016). The strings are transposed into a column-major file. Each round reads one
column, from last to first, and inserts one suffix per string at the position given by the LF mapping, so suffixes
are never compared directly. Multiple collections are sorted together: each round reads the previous round's file
sequentially, one collection's arrays at a time, and writes the next file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
from pyarrow import NativeFile
from pyarrow.fs import FileSystem, SubTreeFileSystem


class SuffixIndex(NamedTuple):
    """Arrays with one entry per suffix, in sorted order. String terminators sort before any byte and never match.

    ``suffixes`` holds ``string * stride + offset``, where the stride is the maximum string length plus 1. ``bwt`` is
    the byte preceding the suffix, or 0 for a full string. ``lcp`` is the common prefix length with the previous suffix.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    suffixes: np.ndarray


@contextmanager
def round_files(folder: str) -> Iterator[FileSystem]:
    """Create a temporary subdirectory for a single task attempt and delete it on exit."""
    # Hadoop does not escape the paths in its URIs and uses its own scheme (s3a) for S3.
    base_uri = (
        folder
        if folder.startswith("/")
        else quote(folder.replace("s3a://", "s3://"), safe=":/@")
    )
    fs, path = FileSystem.from_uri(f"{base_uri}/{uuid.uuid4().hex}")
    fs.create_dir(path)
    try:
        yield SubTreeFileSystem(path, fs)
    finally:
        fs.delete_dir(path)


def build_suffix_indexes(
    collections: Sequence[Sequence[bytes]], fs: FileSystem
) -> Iterator[SuffixIndex]:
    """Build a suffix index for each collection of one or more strings, using one shared file per round.

    Runtime is proportional to the total string length times the maximum string length.
    """
    states = [_SuffixSortState(strings) for strings in collections]
    num_rounds = max((state.stride for state in states), default=0)
    # Column c holds the byte before offset c.
    padded = b"".join(
        (b"\0" + string).ljust(num_rounds, b"\0")
        for strings in collections
        for string in strings
    )
    with fs.open_output_stream("columns") as columns, fs.open_output_stream(
        f"round-{num_rounds}"
    ):
        columns.write(
            np.frombuffer(padded, np.uint8)
            .reshape(-1, max(num_rounds, 1))
            .T[::-1]
            .copy()
        )
    del padded

    with fs.open_input_stream("columns") as columns:
        for offset in reversed(range(num_rounds)):
            prev_path = f"round-{offset + 1}"
            with fs.open_input_stream(prev_path) as source, fs.open_output_stream(
                f"round-{offset}"
            ) as sink:
                for state in states:
                    state.advance(
                        offset,
                        _read_array(columns, np.uint8, len(state.lengths)),
                        source,
                        sink,
                    )
            fs.delete_file(prev_path)
    fs.delete_file("columns")
    with fs.open_input_stream("round-0") as final_round:
        for state in states:
            bwt, lcp = state.read(final_round)
            yield SuffixIndex(
                bwt,
                lcp,
                _build_suffix_array(bwt, state.newest, state.lengths, state.stride),
            )
    fs.delete_file("round-0")


class _SuffixSortState:
    """In-memory state of one collection between rounds. Memory scales with the number of strings, not suffixes."""

    def __init__(self, strings: Sequence[bytes]) -> None:
        self.lengths = np.array([len(string) for string in strings])
        self.stride = int(self.lengths.max()) + 1
        self.suffixes = 0
        self.newest = self.owners = np.zeros(0, int)

    def read(self, stream: NativeFile) -> tuple[np.ndarray, np.ndarray]:
        return _read_array(stream, np.uint8, self.suffixes), _read_array(
            stream, np.min_scalar_type(self.stride), self.suffixes
        )

    def advance(
        self, offset: int, column: np.ndarray, source: NativeFile, sink: NativeFile
    ) -> None:
        """Insert the suffixes that start at ``offset``."""
        if offset < self.stride:
            new_string_ids = np.flatnonzero(self.lengths == offset)
            bwt, lcp, self.newest, self.owners = _insert_suffixes(
                *self.read(source), self.newest, self.owners, new_string_ids
            )
            bwt[self.newest], self.suffixes = column[self.owners], len(bwt)
            sink.write(bwt)
            sink.write(lcp)


def _insert_suffixes(
    bwt: np.ndarray,
    lcp: np.ndarray,
    prev_positions: np.ndarray,
    string_ids: np.ndarray,
    new_string_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Extend the suffixes of ``string_ids`` at ``prev_positions`` by a byte and add terminators for ``new_string_ids``.

    Terminators sort first. Every other suffix is an existing suffix with its BWT byte prepended, ordered by a stable
    sort of the BWT (the LF mapping). The caller must fill in the BWT bytes of the inserted suffixes.
    """
    sort_order = np.argsort(bwt, kind="stable")
    is_latest = np.zeros(len(bwt), bool)
    is_latest[prev_positions] = True
    ranks = np.flatnonzero(is_latest.take(sort_order))
    num_terminators = len(string_ids) + len(new_string_ids)
    positions = np.concatenate(
        [np.arange(len(string_ids), num_terminators), num_terminators + ranks]
    )

    is_existing = np.ones(len(bwt) + num_terminators, bool)
    is_existing[positions] = False
    new_bwt = np.empty(len(is_existing), bwt.dtype)
    new_lcp = np.zeros(len(is_existing), lcp.dtype)
    new_bwt[is_existing], new_lcp[is_existing] = bwt, lcp
    changed_ranks = np.concatenate([ranks, ranks[ranks + 1 < len(bwt)] + 1])
    new_lcp[num_terminators + changed_ranks] = _compute_lcp(
        bwt, lcp, sort_order, changed_ranks
    )
    return (
        new_bwt,
        new_lcp,
        positions,
        np.concatenate(
            [
                new_string_ids,
                string_ids[np.searchsorted(prev_positions, sort_order[ranks])],
            ]
        ),
    )


def _compute_lcp(
    bwt: np.ndarray, lcp: np.ndarray, sort_order: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the LCP at each rank: 0 if the first bytes differ, else 1 + the minimum LCP between the source suffixes."""
    previous = sort_order[ranks - 1]
    current = sort_order[ranks]
    matching = np.flatnonzero((ranks > 0) & (bwt[previous] == bwt[current]))
    # Sort in descending order so that reduceat skips the gaps between ranges.
    matching = matching[np.argsort(-current[matching])]
    bounds = np.column_stack([previous[matching] + 1, current[matching]]).ravel()
    prefix_lengths = np.zeros(len(ranks), lcp.dtype)
    prefix_lengths[matching] = (
        np.minimum(np.minimum.reduceat(lcp, bounds)[::2], lcp[current[matching]]) + 1
    )
    return prefix_lengths


def _build_suffix_array(
    bwt: np.ndarray, full_string_positions: np.ndarray, lengths: np.ndarray, stride: int
) -> np.ndarray:
    """Recover the suffix array by following the LF mapping backwards from the end of each string."""
    extendable = np.delete(np.arange(len(bwt)), full_string_positions)
    lf_mapping = np.empty(len(bwt), int)
    suffixes = np.empty(len(bwt), int)
    lf_mapping[extendable[np.argsort(bwt[extendable], kind="stable")]] = np.arange(
        len(lengths), len(bwt)
    )
    insertion_order = np.argsort(-lengths, kind="stable")
    positions = np.arange(len(lengths))
    starts = insertion_order * stride + lengths[insertion_order]
    while len(positions):
        suffixes[positions] = starts
        is_active = starts % stride > 0
        positions = lf_mapping[positions[is_active]]
        starts = starts[is_active] - 1
    return suffixes


def _read_array(stream: NativeFile, dtype: np.dtype, count: int) -> np.ndarray:
    return np.frombuffer(stream.read_buffer(count * np.dtype(dtype).itemsize), dtype)
