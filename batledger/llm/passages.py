"""Exact substring deduplication using a bucketed suffix array.

A window is the `length` bytes at a given position, and its anchor (minimizer) is the minimum hash
of the shorter seeds inside it. Equal windows have equal anchors, so the suffix array can be
partitioned into one bucket per anchor. Adjacent windows usually share an anchor and are shuffled
together as one segment.

1. Count anchors. Windows whose anchor occurs once are unique, so their bytes are never shuffled.
2. Extract the remaining segments and deduplicate them, keeping a count of the copies.
3. Sort each bucket's suffixes; a window is repeated if it has the same rank as another.
4. Treat buckets too large for one task as a small corpus of segments and recurse with whole
   windows as seeds, which leaves one distinct window per bucket.

Hashes are only used to partition the windows. Equality is decided by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline_outer,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from batledger.llm.blocks import (
    HASH_BASE,
    RollingHash,
    TextBlock,
    iter_text_blocks,
    expand_group_indices,
    counts_to_offsets,
)
from batledger.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    materialize,
    materialize_with_cleanup,
    text_or_empty,
    with_text,
)
from batledger.llm.expressions import between, let
from batledger.llm.suffix_sort import rank_suffixes
from batledger.operators.sizing import compute_partition_count

MIN_BYTES = 200
SEGMENTS_PER_BUCKET = 1000

_WINDOWS_PER_SEGMENT = 512
_SEGMENTS_PER_TASK = 100_000
_SUFFIXES_PER_SORT = 1 << 16
_SEGMENT_KEY = ["segment_id", "segment_hash"]
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_repeated_spans(
    docs: DataFrame, length: int = MIN_BYTES, bucket_segments: int = SEGMENTS_PER_BUCKET
) -> DataFrame:
    """Find all byte ranges covered by a substring of `length` bytes that occurs more than once.

    Returns one row per input row with `doc_id`, `n_bytes` (UTF-8 text length), `spans` (`start` and
    exclusive `end` of the maximal covered ranges, in order) and `kept` (the remaining bytes,
    concatenated). Substrings never cross document boundaries, but may repeat or overlap within a
    document. Every occurrence is reported, including the first.

    Null, empty or short texts have no spans. Rows with null ids are processed normally, and
    duplicate rows count as copies of each other. Other columns are ignored, and empty input gives
    an empty result. `bucket_segments` limits the size of one sort and does not affect the result.
    """
    text_bytes = text_or_empty().cast("binary")
    annotated_df = _with_spans(docs.select("doc_id", "text"), length, bucket_segments)
    return annotated_df.select("row.*", "spans").select(
        "doc_id",
        F.length(text_bytes).cast("long").alias("n_bytes"),
        "spans",
        let(text_bytes, lambda data: _remove_spans(data, col("spans")))
        .cast("binary")
        .alias("kept"),
    )


def remove_repeated_passages(
    docs: DataFrame, length: int = MIN_BYTES, bucket_segments: int = SEGMENTS_PER_BUCKET
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans`, keeping all columns and updating `n_chars`.

    Partially covered characters are removed entirely, and documents that lose all their text are
    dropped. Null and empty texts are left unchanged.
    """
    spans = col("spans")
    text_bytes = col("row.text").cast("binary")
    remaining_text = let(
        text_bytes,
        lambda data: let(
            _align_to_char_boundaries(data, spans), partial(_remove_spans, data)
        ),
    )
    text = when(size(spans) > 0, remaining_text).otherwise(col("row.text"))
    # Explode a single-element array so the filter does not re-evaluate the span removal.
    cleaned_df = _with_spans(docs, length, bucket_segments).select(
        "*", explode(array(text)).alias("rest")
    )
    retained_df = cleaned_df.filter((size(spans) == 0) | (col("rest") != ""))
    result_df = retained_df.select(
        col("row").withField("text", col("rest")).alias("row")
    ).select("row.*")
    return with_text(result_df, col("text"))


def _with_spans(docs: DataFrame, length: int, bucket_segments: int) -> DataFrame:
    """Return each document as a `row` struct together with its repeated `spans`."""
    texts_df = docs.select(
        *document_key(),
        lit(1).cast("long").alias("copies"),
        text_or_empty().cast("binary").alias("bytes"),
    )

    def compute_spans() -> DataFrame:
        windows_df = _find_repeated_windows(
            texts_df, length, (length + 1) // 2, bucket_segments
        )
        byte_range = struct(
            col("first").alias("start"), (col("last") + length).alias("end")
        )
        ranges_df = windows_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            sort_array(collect_set(byte_range)).alias("ranges")
        )
        return ranges_df.select(
            *DOCUMENT_KEY_COLUMNS, let(col("ranges"), _merge_ranges).alias("spans")
        )

    return (
        docs.select(*document_key(), struct("*").alias("row"))
        .join(materialize_with_cleanup(compute_spans), DOCUMENT_KEY_COLUMNS, "left")
        .select("row", coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans"))
    )


def _find_repeated_windows(
    texts_df: DataFrame, length: int, seed: int, bucket_segments: int
) -> DataFrame:
    """Find runs (`first` to `last`) of repeated windows in `bytes`, weighting rows by `copies`."""
    segments_df = _find_candidate_segments(texts_df, length, seed)
    distinct_segments = materialize(
        segments_df.groupBy("anchor", "bytes").agg(F.sum("copies").alias("copies")),
        size=count("*"),
    )
    keyed_df = distinct_segments.rows.select(*_segment_key(DOCUMENT_KEY_COLUMNS), "*")
    is_skewed = col("count") > bucket_segments if seed < length else lit(False)
    skewed_anchors = materialize(
        keyed_df.groupBy("anchor").count().filter(is_skewed), size=count("*")
    )

    n_partitions = compute_partition_count(
        texts_df.sparkSession,
        distinct_segments.measured["size"],
        _SEGMENTS_PER_TASK,
        2000,
    )
    has_skew = skewed_anchors.measured["size"] > 0
    non_skewed_df = (
        keyed_df.join(skewed_anchors.rows, "anchor", "left_anti")
        if has_skew
        else keyed_df
    )
    repeats_df = non_skewed_df.repartition(n_partitions, xxhash64("anchor")).mapInArrow(
        partial(_sort_buckets, length=length),
        "key_id long, key_hash long, first int, last int",
    )
    if has_skew:
        skewed_df = materialize(
            keyed_df.join(skewed_anchors.rows, "anchor", "left_semi").drop("anchor")
        ).rows
        repeats_df = repeats_df.unionByName(
            _find_repeated_windows(skewed_df, length, length, bucket_segments)
        )
    with distinct_segments, skewed_anchors:
        repeats_df = materialize(repeats_df.toDF(*_SEGMENT_KEY, "first", "last")).rows
    return segments_df.join(repeats_df, _SEGMENT_KEY).select(
        *DOCUMENT_KEY_COLUMNS,
        *((col("offset") + col(bound)).alias(bound) for bound in ("first", "last")),
    )


def _find_candidate_segments(texts_df: DataFrame, length: int, seed: int) -> DataFrame:
    """Every segment whose anchor occurs more than once, with its `offset` in its text."""
    segments_df = texts_df.mapInArrow(
        partial(_segment_batches, length=length, seed=seed),
        "key_id long, key_hash long, anchor long, offset int, windows int, weight long",
    )
    with materialize(segments_df) as anchors:
        weights_df = anchors.rows.groupBy("anchor").agg(F.sum("weight").alias("weight"))
        with materialize(
            weights_df.filter(col("weight") > 1).select("anchor")
        ) as repeated_anchors:
            candidates = materialize(
                anchors.rows.join(repeated_anchors.rows, "anchor")
                .groupBy(*DOCUMENT_KEY_COLUMNS)
                .agg(sort_array(collect_set(struct("offset", "windows", "anchor"))))
                .toDF(*DOCUMENT_KEY_COLUMNS, "places")
            )

    def extract_segments(data: Column) -> Column:
        def with_bytes(segment: Column) -> Column:
            end = segment["offset"] + segment["windows"] + (length - 1)
            return segment.withField("bytes", between(data, segment["offset"], end))

        return transform("places", with_bytes)

    with candidates:
        return materialize(
            texts_df.join(candidates.rows, DOCUMENT_KEY_COLUMNS)
            # Reading a binary column copies it, so read each text once for all its segments.
            .select(
                *DOCUMENT_KEY_COLUMNS,
                "copies",
                inline_outer(let(col("bytes"), extract_segments)),
            ).select(
                *DOCUMENT_KEY_COLUMNS,
                *_segment_key(_SEGMENT_KEY),
                "offset",
                "anchor",
                "copies",
                "bytes",
            )
        ).rows


def _segment_key(column_names: list[str]) -> list[Column]:
    return [
        xxhash64(lit(salt), "bytes").alias(name)
        for salt, name in enumerate(column_names)
    ]


def _segment_batches(
    batches: Iterator[pa.RecordBatch], length: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, block in iter_text_blocks(batch["bytes"], 1 << 16):
            if len(block.data) >= length:
                text_idx, offsets, window_counts, anchors, anchor_repeats = (
                    _segment_block(block, length, seed)
                )
                source_rows = batch.select([*DOCUMENT_KEY_COLUMNS, "copies"]).take(
                    rows.start + text_idx
                )
                yield pa.record_batch(
                    {
                        **{name: source_rows[name] for name in DOCUMENT_KEY_COLUMNS},
                        "anchor": anchors.view(np.int64),
                        "offset": offsets.astype(np.int32),
                        "windows": window_counts.astype(np.int32),
                        "weight": source_rows["copies"].to_numpy() + anchor_repeats,
                    }
                )


def _segment_block(block: TextBlock, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """Return the text index, offset, window count and anchor of each run of windows sharing an
    anchor, and whether the anchor repeats within the run, as it does in periodic text.
    """
    hashes = RollingHash(block.data).windows(seed) * HASH_BASE
    position_mask = np.uint64(0xFFFFFFFF)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    width, seeds_per_window = 1, length - seed + 1
    while width < seeds_per_window:
        step = min(width, seeds_per_window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    anchor_positions = (minimizers & position_mask).view(np.int64)
    anchors = hashes[anchor_positions]

    window_ends = np.maximum(block.bounds[1:] - length + 1, block.bounds[:-1])
    anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    run_bounds = np.unique(np.concatenate([anchor_changes, block.bounds, window_ends]))
    text_idx = np.searchsorted(block.bounds, run_bounds[:-1], "right") - 1
    run_lengths = np.diff(run_bounds) * (run_bounds[:-1] < window_ends[text_idx])
    run_idx, chunk_idx = expand_group_indices(-(-run_lengths // _WINDOWS_PER_SEGMENT))
    starts = run_bounds[run_idx] + chunk_idx * _WINDOWS_PER_SEGMENT
    window_counts = np.minimum(run_bounds[run_idx + 1] - starts, _WINDOWS_PER_SEGMENT)
    anchor_repeats = (
        anchor_positions[starts] != anchor_positions[starts + window_counts - 1]
    )
    return (
        text_idx[run_idx],
        starts - block.bounds[text_idx[run_idx]],
        window_counts,
        anchors[starts],
        anchor_repeats,
    )


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Sort a partition's buckets in chunks and yield each segment's runs of repeated windows."""
    batches = list(batches)
    if not batches:
        return
    segments = pa.concat_batches(batches).sort_by("anchor")
    ((_, block),) = iter_text_blocks(segments["bytes"], segments.nbytes)
    copies = segments["copies"].to_numpy()
    window_counts = np.diff(block.bounds) - length + 1
    bucket_offsets = counts_to_offsets(
        np.unique(segments["anchor"], return_counts=True)[1]
    )
    suffix_offsets = counts_to_offsets(window_counts)[bucket_offsets]
    _, chunk_starts = np.unique(
        suffix_offsets[:-1] // _SUFFIXES_PER_SORT, return_index=True
    )
    for low, high in zip(chunk_starts, [*chunk_starts[1:], len(bucket_offsets) - 1]):
        bounds = block.bounds[bucket_offsets[low] : bucket_offsets[high] + 1]
        segment_idx, window_idx = expand_group_indices(
            window_counts[bucket_offsets[low] : bucket_offsets[high]]
        )
        data = block.data[bounds[0] : bounds[-1]]
        starts = bounds[segment_idx] - bounds[0] + window_idx
        ranks = rank_suffixes(
            data, starts, length, np.diff(suffix_offsets[low : high + 1])
        )
        segment_idx += bucket_offsets[low]
        is_repeated = np.bincount(ranks, copies[segment_idx])[ranks] > 1

        continues_run = np.r_[
            False, is_repeated[1:] & is_repeated[:-1] & (window_idx[1:] > 0), False
        ]
        is_run_start, is_run_end = (
            is_repeated & ~continues_run[:-1],
            is_repeated & ~continues_run[1:],
        )
        yield pa.record_batch(
            {
                **{
                    name: segments[name].take(segment_idx[is_run_start])
                    for name in DOCUMENT_KEY_COLUMNS
                },
                "first": window_idx[is_run_start].astype(np.int32),
                "last": window_idx[is_run_end].astype(np.int32),
            }
        )


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Both starts and ends must be in ascending order."""

    def has_gap_before(index: Column) -> Column:
        has_gap = get(ranges, index)["start"] > get(ranges, index - 1)["end"]
        return coalesce(has_gap, lit(True))

    return zip_with(
        F.filter(ranges, lambda _, i: has_gap_before(i)),
        F.filter(ranges, lambda _, i: has_gap_before(i + 1)),
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans. Joining as strings preserves arbitrary bytes."""
    gaps = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], F.length(data)),
        lambda start, end: between(data, start, end).cast("string"),
    )
    return array_join(gaps, "")


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Expand each span to the nearest UTF-8 character boundaries."""

    def align_offset(offset: Column, direction: int) -> Column:
        positions = transform(
            sequence(lit(0), lit(3)), lambda distance: offset + direction * distance
        )
        continuation_range = lit(b"\x80"), lit(b"\xbf")
        boundaries = F.filter(
            positions,
            lambda pos: ~between(data, pos, pos + 1).between(*continuation_range),
        )
        return coalesce(get(boundaries, 0), offset)

    return transform(
        spans,
        lambda span: struct(
            align_offset(span["start"], -1).alias("start"),
            align_offset(span["end"], 1).alias("end"),
        ),
    )
