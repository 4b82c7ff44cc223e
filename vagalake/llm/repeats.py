"""Exact substring deduplication using suffix arrays of string collections.

A *window* is a substring of the minimum length that counts as a duplicate. Sorting all suffixes of the corpus would
shuffle it many times, so the windows are first partitioned into collections that co-locate identical windows:

1. A window's *anchor* (minimizer) is its lowest-hash substring of about a third of its length, so identical windows
   have identical anchors. Consecutive windows with the same anchor form a *segment*. Only the anchor hashes are
   shuffled. A segment with a unique anchor contains no duplicates.
2. The remaining segments are extracted, grouped by anchor and deduplicated, keeping the earliest position. An
   oversized group is split by longer substrings around the anchor, down to single windows if necessary.
3. Strings that share such a longer substring form collections, whose suffixes are sorted column by column
   (:mod:`vagalake.llm.bwt`). A run of suffixes with a window-length common prefix is a set of identical windows, of
   which only the earliest is a first occurrence.
4. Windows from step 2 that are not first occurrences are removed from their documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vagalake.llm.buckets import map_buckets, split_oversized_buckets
from vagalake.llm.bwt import build_suffix_indexes, round_files
from vagalake.llm.corpus import read_table
from vagalake.llm.words import concat_ranges, raw_bytes, run_starts
from vagalake.llm.workers import Batches, map_batches, text_blocks
from vagalake.operators.ordered import first_per_key
from vagalake.session import freeing_shuffles, new_scratch_path, write_scratch

WINDOW_BYTES = 100
MAX_WINDOW_BYTES = 2**15
COLLECTION_STRINGS = 2048
# A task sorts collections totalling this many strings in lockstep, so they can share each round's files.
MAX_STRINGS_PER_STEP = 2**16
SPLIT_FAN_OUT = 4
SCAN_BYTES = 2**16
ANCHORS_PER_BATCH = 2**18
BYTE_CODES = np.random.default_rng(0).integers(2**32, size=256, dtype=np.uint32)
ROLLING_FACTOR = np.uint32(0x9E3779B1)
MAX_ID = 2**63 - 1
# A document's sort key in the corpus: its id, with a text hash as the tiebreaker for duplicate ids.
DOCUMENT_KEYS = ["rank", "text_hash"]
# A run of windows is packed into one long: 32 bits for the start, 16 for the anchor offset, 16 for the window count.
RUN_SCHEMA = "rank long, text_hash long, run long"
MARKED_RUN_PATTERN = re.compile(b"\x01+")


@dataclass(frozen=True)
class WindowGeometry:
    """Window and anchor lengths in bytes, and the number of possible anchor offsets within a window."""

    window: int

    @property
    def anchor(self) -> int:
        return 1 << max((self.window // 3).bit_length() - 1, 0)

    @property
    def offsets(self) -> int:
        return self.window - self.anchor + 1


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier 100-byte substring, with a digest of the remainder."""
    return remove_repeats(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def remove_repeats(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    collection_strings: int = COLLECTION_STRINGS,
    rounds_dir: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``kept`` bytes and the maximal ``removed`` spans for each input row.

    A byte of the UTF-8 text is removed if it is covered by a window that also occurs earlier, either in a document
    with a smaller id or in the same document. Overlapping occurrences count, and windows never cross documents. A span
    may split a multi-byte character, so ``kept`` is binary. The suffix sorts write their files to subdirectories of
    ``rounds_dir``, which defaults to shared scratch space; each file is read only by the task that wrote it.

    Null text is treated as empty, text shorter than a window is unchanged, and long text is never truncated. Null ids
    sort last. Rows with the same id and text count as one document and get the same result; different texts with the
    same id are ordered by hash. An empty table returns no rows.
    """
    if not 0 < window_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"A window has 1 to {MAX_WINDOW_BYTES} bytes.")
    geometry = WindowGeometry(window_bytes)
    rows, texts = _rows_and_documents(docs)

    candidates = _materialize(
        _collect_runs_per_document(_shared_segments(texts, geometry), "suspects")
    )
    strings = map_batches(
        texts.join(candidates, DOCUMENT_KEYS),
        partial(_extract_substrings, geometry),
        f"{RUN_SCHEMA}, string binary",
    )
    strings = _materialize(_deduplicate_strings(_bucket_by_anchor(strings, geometry)))
    collections = split_oversized_buckets(
        strings, collection_strings, partial(_bucket_by_longer_core, geometry)
    )
    rounds_dir = rounds_dir or new_scratch_path(docs.sparkSession, "rounds")
    find_first_runs = partial(
        _first_occurrences, geometry, collection_strings, rounds_dir
    )
    first_runs = _materialize(
        _collect_runs_per_document(
            map_buckets(collections, find_first_runs, RUN_SCHEMA, MAX_STRINGS_PER_STEP),
            "firsts",
        )
    )

    joined = (
        rows.join(candidates, DOCUMENT_KEYS, "left")
        .join(first_runs, DOCUMENT_KEYS, "left")
        .drop(*DOCUMENT_KEYS)
    )
    result_schema = (
        "n_bytes long, kept binary, removed array<struct<start: long, end: long>>"
    )
    return map_batches(
        joined,
        partial(_remove_repeated_spans, geometry),
        f"{docs.select('doc_id').schema.toDDL()}, {result_schema}",
    )


def _rows_and_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their document keys, and the deduplicated documents.

    Text is hashed and shuffled only for rows with duplicate ids.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)).alias("rank")
    rows = docs.select(
        rank,
        "doc_id",
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
    )
    duplicate_ids = write_scratch(
        rows.groupBy("rank").count().filter(F.col("count") > 1).select("rank"),
        "shared-ids",
    )
    unique_id_rows = rows.join(duplicate_ids, "rank", "left_anti").withColumn(
        "text_hash", F.lit(0).cast("long")
    )
    duplicate_id_rows = rows.join(duplicate_ids, "rank", "left_semi").withColumn(
        "text_hash", F.xxhash64("text")
    )
    return unique_id_rows.unionByName(duplicate_id_rows), unique_id_rows.unionByName(
        first_per_key(duplicate_id_rows, DOCUMENT_KEYS, DOCUMENT_KEYS)
    ).drop("doc_id")


def _materialize(rows: DataFrame) -> DataFrame:
    """Write an intermediate result to scratch space and free its shuffle files immediately to limit peak disk usage."""
    with freeing_shuffles(rows.sparkSession):
        return write_scratch(rows, "repeats")


def _collect_runs_per_document(runs: DataFrame, output_col: str) -> DataFrame:
    """Collect each document's runs into a list far smaller than its text. Map-side aggregation would save nothing."""
    return (
        runs.repartition(*DOCUMENT_KEYS)
        .groupBy(*DOCUMENT_KEYS)
        .agg(F.collect_list("run").alias(output_col))
    )


def _shared_segments(texts: DataFrame, geometry: WindowGeometry) -> DataFrame:
    segments = map_batches(
        texts,
        partial(_anchored_segments, geometry),
        f"{RUN_SCHEMA}, bucket long, shared boolean",
    )
    return map_buckets(segments, _filter_shared_anchors, RUN_SCHEMA)


def _filter_shared_anchors(segments: pa.RecordBatch) -> Batches:
    sizes = np.diff(run_starts(segments["bucket"].to_numpy()), append=len(segments))
    yield segments.filter(
        pc.or_(segments["shared"], np.repeat(sizes > 1, sizes))
    ).select([*DOCUMENT_KEYS, "run"])


def _anchored_segments(geometry: WindowGeometry, batches: Batches) -> Batches:
    """Yield every segment, using its anchor hash as the bucket key.

    An anchor that repeats within a batch is flagged as ``shared``. One of its segments keeps the hash so that other
    batches can match it, and the rest are salted. This avoids a hot key even for a passage in a third of all documents.
    """
    anchor_bytes = geometry.anchor
    for batch in batches:
        data, offsets = raw_bytes(batch["text"])
        content, scan_starts = data.tobytes(), range(
            0, len(data) - geometry.window + 1, SCAN_BYTES
        )
        for doc_indices, runs, anchor_positions in _coalesce_chunks(
            _scan_segments(geometry, data, offsets, start) for start in scan_starts
        ):
            hashes = (
                xxh3_64_intdigest(content[pos : pos + anchor_bytes])
                for pos in anchor_positions.tolist()
            )
            anchors = np.fromiter(hashes, np.uint64, len(anchor_positions)).view(
                np.int64
            )
            order = np.argsort(anchors)
            sizes = np.diff(run_starts(anchors[order]), append=len(order))
            is_shared = np.zeros(len(order), bool)
            is_shared[order] = np.repeat(sizes > 1, sizes)
            anchors[order] += concat_ranges(np.zeros_like(sizes), sizes)
            key_columns = batch.select(DOCUMENT_KEYS).take(doc_indices).columns
            yield pa.record_batch(
                [*key_columns, runs, anchors, is_shared],
                [*DOCUMENT_KEYS, "run", "bucket", "shared"],
            )


def _coalesce_chunks(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (count := count + chunk.shape[1]) >= ANCHORS_PER_BATCH:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if count:
        yield np.hstack(buffer)


def _scan_segments(
    geometry: WindowGeometry, data: np.ndarray, offsets: np.ndarray, scan_start: int
) -> np.ndarray:
    """Return each segment's document index, run and anchor position for ``SCAN_BYTES`` windows from ``scan_start``."""
    hashes = BYTE_CODES.take(
        data[scan_start : scan_start + SCAN_BYTES + geometry.window - 1]
    )
    width = 1
    while width < geometry.anchor:
        hashes = hashes[:-width] * ROLLING_FACTOR + hashes[width:]
        hashes ^= hashes >> 15
        width *= 2
    minimizers = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    width = 1
    while step := min(width, geometry.offsets - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    text_starts = offsets[
        np.searchsorted(offsets, scan_start) : np.searchsorted(
            offsets, scan_start + len(minimizers)
        )
    ]
    starts = np.union1d(scan_start + run_starts(minimizers), text_starts)
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    counts = (
        np.minimum(
            np.append(starts[1:], scan_start + len(minimizers)),
            offsets[doc_indices + 1] - geometry.window + 1,
        )
        - starts
    )
    anchor_positions = scan_start + (minimizers[starts - scan_start] & (2**31 - 1))
    return np.array(
        [
            doc_indices,
            _pack_runs(
                starts - offsets[doc_indices], counts, anchor_positions - starts
            ),
            anchor_positions,
        ]
    )[:, counts > 0]


def _pack_runs(
    starts: np.ndarray, counts: np.ndarray, anchor_offsets: np.ndarray | int = 0
) -> np.ndarray:
    return starts << 32 | anchor_offsets << 16 | counts


def _unpack_runs(runs: np.ndarray) -> Iterator[tuple[int, int]]:
    return zip((runs >> 32).tolist(), (runs & 0xFFFF).tolist())


def _extract_substrings(geometry: WindowGeometry, batches: Batches) -> Batches:
    for batch in batches:
        data, offsets = raw_bytes(batch["text"])
        content, tail_bytes = data.tobytes(), geometry.window - 1
        doc_indices = pc.list_parent_indices(batch["suspects"]).to_numpy()
        runs = batch["suspects"].flatten().to_numpy()
        for start in range(0, len(runs), SCAN_BYTES):
            chunk_doc_indices, chunk_runs = (
                doc_indices[start : start + SCAN_BYTES],
                runs[start : start + SCAN_BYTES],
            )
            strings = [
                content[pos : pos + count + tail_bytes]
                for pos, count in _unpack_runs(
                    chunk_runs + (offsets[chunk_doc_indices] << 32)
                )
            ]
            key_columns = batch.select(DOCUMENT_KEYS).take(chunk_doc_indices).columns
            yield pa.record_batch(
                [*key_columns, chunk_runs, pa.array(strings, pa.binary())],
                [*DOCUMENT_KEYS, "run", "string"],
            )


def _bucket_by_anchor(strings: DataFrame, geometry: WindowGeometry) -> DataFrame:
    offset = F.shiftright("run", 16).bitwiseAND(0xFFFF).cast("int")
    bucket = F.xxhash64(F.substring("string", offset + 1, geometry.anchor))
    return strings.withColumns(
        {"bucket": bucket, "offset": offset, "start": F.shiftright("run", 32)}
    )


def _deduplicate_strings(strings: DataFrame) -> DataFrame:
    """Keep the first occurrence of each string per bucket. Duplicates are combined map-side, before the shuffle."""
    first = F.min(F.struct(*DOCUMENT_KEYS, "start")).alias("first")
    return (
        strings.groupBy("bucket", "offset", "string")
        .agg(first)
        .select("bucket", "offset", "string", "first.*")
    )


def _bucket_by_longer_core(
    geometry: WindowGeometry, strings: DataFrame, depth: int
) -> DataFrame:
    """Split each string's windows into sub-buckets by anchor offset.

    Identical windows have the same anchor offset. All windows whose offsets fall in the same range of size ``width``
    share a core of ``window - width + 1`` bytes around their anchor, which determines the sub-bucket key.
    """
    width = math.ceil(geometry.offsets / SPLIT_FAN_OUT**depth)
    offset = F.col("offset")
    last_window = F.length("string") - geometry.window
    range_ids = F.sequence(
        F.floor((offset - last_window) / width), F.floor(offset / width)
    )
    exploded = strings.withColumn("part", F.explode(range_ids))
    core_start = (offset - F.col("part") * width).cast("int")
    first = F.greatest(core_start - width + 1, F.lit(0))
    last = F.least(core_start, last_window)

    def slice_string(start: Column, length: Column | int) -> Column:
        return F.substring("string", start + 1, length)

    sub_bucket_columns = {
        "bucket": F.xxhash64(
            "bucket", "part", slice_string(core_start, geometry.window - width + 1)
        ),
        "offset": offset - first,
        "string": slice_string(first, last - first + geometry.window),
        "start": F.col("start") + first,
    }
    return _deduplicate_strings(exploded.withColumns(sub_bucket_columns))


def _first_occurrences(
    geometry: WindowGeometry, collection_strings: int, folder: str, rows: pa.RecordBatch
) -> Batches:
    """Yield the runs of windows with no earlier occurrence. Small buckets are sorted together as one collection."""
    strings = rows["string"].to_pylist()
    window_counts = pc.binary_length(rows["string"]).to_numpy() - geometry.window + 1
    starts, stops = _candidate_window_ranges(
        geometry, strings, rows["offset"].to_numpy(), window_counts
    )
    for run_offsets, counts in ((0 * starts, starts), (stops, window_counts - stops)):
        yield _to_run_batch(
            rows, np.flatnonzero(counts), run_offsets[counts > 0], counts[counts > 0]
        )

    candidates = np.flatnonzero(starts < stops)
    bucket_starts = run_starts(rows["bucket"].to_numpy()[candidates])
    boundaries = [
        *bucket_starts[run_starts(bucket_starts // collection_strings)].tolist(),
        len(candidates),
    ]
    sort_keys = [
        rows["start"].to_numpy() + starts,
        *(rows[name].to_numpy() for name in reversed(DOCUMENT_KEYS)),
    ]
    groups = [candidates[start:stop] for start, stop in pairwise(boundaries)]
    groups = [
        members[np.lexsort([key[members] for key in sort_keys])] for members in groups
    ]
    collections = [
        [strings[i][starts[i] : stops[i] + geometry.window - 1] for i in members]
        for members in groups
    ]
    with round_files(folder) as files:
        for index, members in zip(build_suffix_indexes(collections, files), groups):
            counts = stops[members] - starts[members]
            is_first = np.zeros((len(members), counts.max() + geometry.window), bool)
            is_first.ravel()[
                np.minimum.reduceat(
                    index.suffixes, np.flatnonzero(index.lcp < geometry.window)
                )
            ] = True
            is_first &= np.arange(is_first.shape[1]) < counts[:, None]
            string_indices, edges = np.nonzero(np.diff(is_first, prepend=False))
            string_indices = members[string_indices[::2]]
            yield _to_run_batch(
                rows,
                string_indices,
                starts[string_indices] + edges[::2],
                edges[1::2] - edges[::2],
            )


def _candidate_window_ranges(
    geometry: WindowGeometry,
    strings: list[bytes],
    offsets: np.ndarray,
    window_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's range of windows that share a core (:func:`_bucket_by_longer_core`) with another string.

    Windows outside this range are unique and do not need sorting.
    """
    width = math.ceil(geometry.offsets / SPLIT_FAN_OUT)
    min_range_ids = (offsets - window_counts + 1) // width
    counts = offsets // width - min_range_ids + 1
    string_indices = np.repeat(np.arange(len(strings)), counts)
    range_ids = concat_ranges(min_range_ids, counts)
    core_starts = offsets[string_indices] - range_ids * width
    core_bytes = geometry.window - width + 1
    core_locations = zip(
        string_indices.tolist(), core_starts.tolist(), range_ids.tolist()
    )
    hashes = [
        xxh3_64_intdigest(strings[i][pos : pos + core_bytes], range_id)
        for i, pos, range_id in core_locations
    ]
    _, hash_ids, hash_counts = np.unique(
        np.array(hashes, np.uint64), return_inverse=True, return_counts=True
    )
    string_indices = string_indices[hash_counts[hash_ids] > 1]
    core_starts = core_starts[hash_counts[hash_ids] > 1]

    starts = window_counts.astype(np.int64)
    stops = np.zeros(len(strings), np.int64)
    np.minimum.at(starts, string_indices, np.maximum(core_starts - width + 1, 0))
    np.maximum.at(
        stops,
        string_indices,
        np.minimum(core_starts + 1, window_counts[string_indices]),
    )
    return starts, np.maximum(starts, stops)


def _to_run_batch(
    strings: pa.RecordBatch,
    rows: np.ndarray,
    run_offsets: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    runs = _pack_runs(strings["start"].to_numpy()[rows] + run_offsets, counts)
    return strings.select(DOCUMENT_KEYS).take(rows).append_column("run", pa.array(runs))


def _remove_repeated_spans(geometry: WindowGeometry, batches: Batches) -> Batches:
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in batches:
        for rows in (batch[block] for block in text_blocks(batch["text"])):
            texts, candidate_runs, first_runs = (
                rows[name].to_pylist() for name in ("text", "suspects", "firsts")
            )
            removed_spans = [
                _repeated_spans(geometry, len(text), *runs)
                for text, *runs in zip(texts, candidate_runs, first_runs)
            ]
            deduped_texts = [
                b"".join(
                    text[end:start]
                    for (_, end), (start, _) in pairwise(
                        [(0, 0), *spans, (len(text), 0)]
                    )
                )
                for text, spans in zip(texts, removed_spans)
            ]
            sizes = pa.array(map(len, texts), pa.int64())
            columns = [
                rows["doc_id"],
                sizes,
                pa.array(deduped_texts, pa.binary()),
                pa.array(removed_spans, span_type),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "kept", "removed"])


def _repeated_spans(
    geometry: WindowGeometry,
    size: int,
    candidate_runs: list[int] | None,
    first_runs: list[int] | None,
) -> list[tuple[int, int]]:
    if not candidate_runs:
        return []
    duplicate_mask = bytearray(size)
    for runs, flag in ((candidate_runs, b"\x01"), (first_runs or (), b"\x00")):
        for run in runs:
            start, count = run >> 32, run & 0xFFFF
            duplicate_mask[start : start + count] = flag * count
    spans: list[tuple[int, int]] = []
    for match in MARKED_RUN_PATTERN.finditer(duplicate_mask):
        start = (
            spans.pop()[0] if spans and spans[-1][1] >= match.start() else match.start()
        )
        spans.append((start, match.end() + geometry.window - 1))
    return spans
