"""Exact substring deduplication of a corpus using suffix bucket refinement.

A full suffix array would be many times the size of the corpus. Only the order of the first
``length`` bytes of each suffix (its *window*) matters here, so the algorithm is:

1. Bucket windows by q-gram, encoding them as compact numeric runs without their text.
2. Drop buckets whose q-gram occurs only once, and fetch the text *fragments* for the rest.
3. Deduplicate fragments, keeping the earliest, and split oversized buckets by a longer q-gram.
4. Refine the buckets in tasks and emit the first occurrence of each window.

All other windows in a shared bucket are duplicates. Results are never fanned out to every copy of a
passage, so even one that appears in a third of the documents causes no skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    slice_by_weight,
    find_true_runs,
)
from starmart.llm.corpus import KEY, Corpus, text_of
from starmart.llm.storage import workspace
from starmart.llm.suffix_buckets import (
    MAX_REFINED_BYTES,
    Runs,
    bucket_runs,
    find_repeat_positions,
)
from starmart.llm.tasks import (
    SLICE_BYTES,
    Columns,
    with_computed_columns,
    group_offsets,
    colocate_by_key,
    map_batches,
    to_numpy_columns,
    slice_batches,
    rebatch_by_group,
)
from starmart.operators.unions import union_all
from starmart.sources.scratch import ScratchDir, save

_POSITION_SCHEMA = "id bigint, variant bigint, start int"
_RUN_SCHEMA = f"{_POSITION_SCHEMA}, count int, bucket bigint, grams int"
_FRAGMENT_SCHEMA = f"{_POSITION_SCHEMA}, bucket bigint, grams int, content binary"

_MAX_LENGTH = 100_000
_REFINE_BATCH_SIZE = 1 << 16


def remove_repeats(
    docs: DataFrame,
    *,
    length: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier.

    Occurrences are ordered by document ID, then by offset. Substrings are compared as UTF-8 bytes
    of the input, may overlap and never cross documents. These columns are added to every row,
    replacing any of the same name:

    - ``removed``: the maximal removed spans as byte offsets, with exclusive ends.
    - ``kept_bytes``: the remaining content. It is binary because a span can split a character.

    Null text is treated as empty, and empty input gives empty output. Null IDs sort last, and ties
    on ID are broken by a hash of the text. Rows with the same ID and text are treated as one
    document and get the same result.
    """
    if not 1 <= length <= _MAX_LENGTH:
        raise ValueError(f"The length must be from 1 to {_MAX_LENGTH} bytes")
    corpus = Corpus.of(docs, id_column, text_of(text_column))
    gram = -(-length // 3)
    with workspace(docs.sparkSession) as scratch:
        candidates_df = _runs_in_shared_buckets(corpus, length, gram, scratch)
        with_text_df = corpus.rows.join(candidates_df, list(KEY))
        # Materialize first so that the text shuffle is cleaned up before the fragment shuffle.
        fragments_df = scratch.materialize(
            map_batches(with_text_df, _cut_pieces, _FRAGMENT_SCHEMA, length)
        )
        fragments_df = _split_large_buckets(fragments_df, length, gram, scratch)
        first_seen_df = map_batches(
            colocate_by_key(fragments_df, "bucket"),
            _first_occurrences,
            f"{_POSITION_SCHEMA}, count int",
            length,
        )
        first_seen_df = first_seen_df.groupBy(*KEY).agg(
            _collect_structs("start", "count").alias("firsts")
        )
        joined_df = candidates_df.join(first_seen_df, list(KEY), "left")
        compute_bounds = partial(_covered_bytes, length)
        spans_df = with_computed_columns(
            joined_df, F.struct("runs", "firsts"), compute_bounds, "bounds array<int>"
        )
        removals_df = save(spans_df.select(*KEY, "bounds").filter(F.size("bounds") > 0))

    result_df, removal_column = corpus.with_results(removals_df)
    input_column = F.struct(
        corpus.content.alias("text"), F.col(removal_column)["bounds"].alias("bounds")
    )
    schema = "removed array<struct<start: int, end: int>>, kept_bytes binary"
    return with_computed_columns(result_df, input_column, _remove_spans, schema).drop(
        removal_column
    )


def _collect_structs(*fields: str) -> Column:
    return F.collect_list(F.struct(*fields))


def _runs_in_shared_buckets(
    corpus: Corpus, length: int, gram: int, scratch: ScratchDir
) -> DataFrame:
    """Return each document's ``runs`` whose minimizer was selected at more than one position."""
    with ScratchDir(scratch.spark) as step_scratch:
        runs_df = map_batches(corpus.rows, _list_runs, _RUN_SCHEMA, length, gram)
        runs_df = step_scratch.materialize(
            runs_df if corpus.has_unique_ids else runs_df.distinct()
        )
        gram_counts_df = runs_df.groupBy("bucket").agg(F.sum("grams").alias("grams"))
        buckets_df = step_scratch.materialize(
            gram_counts_df.filter("grams > 1").select("bucket")
        )
        runs_by_doc = runs_df.join(buckets_df, "bucket", "left_semi").groupBy(*KEY)
        return scratch.materialize(
            runs_by_doc.agg(_collect_structs(*Runs._fields[1:]).alias("runs"))
        )


def _split_large_buckets(
    fragments_df: DataFrame, length: int, gram: int, scratch: ScratchDir
) -> DataFrame:
    """Deduplicate fragments, keeping the earliest, and split buckets too large for one task.

    The loop terminates because each bucket holds a single fragment once ``gram == length``.
    """
    max_fragments = MAX_REFINED_BYTES // (4 * length)
    completed_dfs = []
    while True:
        earliest = F.min(F.struct(*KEY, "start", "grams")).alias("place")
        deduped_df = fragments_df.groupBy("bucket", "content").agg(earliest)
        fragments_df = scratch.materialize(
            deduped_df.select("place.*", "bucket", "content")
        )
        oversized_df = scratch.materialize(
            fragments_df.groupBy("bucket")
            .count()
            .filter(F.col("count") > max_fragments)
            .select("bucket")
        )
        if gram == length or oversized_df.isEmpty():
            return union_all([*completed_dfs, fragments_df])
        completed_dfs.append(
            fragments_df.join(oversized_df, "bucket", "left_anti").select(
                fragments_df.columns
            )
        )
        gram = length - (length - gram) // 3
        to_rebucket_df = fragments_df.join(oversized_df, "bucket", "left_semi")
        fragments_df = map_batches(
            to_rebucket_df, _recut_pieces, _FRAGMENT_SCHEMA, length, gram
        )


def _position_columns(
    batch: pa.RecordBatch, row_idx: np.ndarray, starts: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: batch[name].to_numpy()[row_idx] for name in KEY} | {"start": starts}


def _list_runs(
    batches: Iterable[pa.RecordBatch], length: int, gram: int
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "content"):
        runs = bucket_runs(*flatten_bytes(batch["content"]), length, gram)
        yield runs._asdict() | _position_columns(batch, runs.text, runs.start)


def _cut_pieces(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[Columns]:
    for batch in slice_batches(batches, "content"):
        yield from _runs_to_fragments(
            batch, Runs(*_unnest(batch["runs"])), np.zeros(len(batch), int), length
        )


def _recut_pieces(
    batches: Iterable[pa.RecordBatch], length: int, gram: int
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "content"):
        runs = bucket_runs(*flatten_bytes(batch["content"]), length, gram)
        yield from _runs_to_fragments(batch, runs, batch["start"].to_numpy(), length)


def _runs_to_fragments(
    batch: pa.RecordBatch, runs: Runs, base_offsets: np.ndarray, length: int
) -> Iterator[Columns]:
    """Extract the text of each run. ``base_offsets`` gives each row's offset in its document."""
    data, offsets = flatten_bytes(batch["content"])
    sizes = runs.count + length - 1
    for chunk in slice_by_weight(sizes, SLICE_BYTES):
        text_ids = runs.text[chunk]
        starts = runs.start[chunk]
        content = data[concat_ranges(offsets[text_ids] + starts, sizes[chunk])]
        yield _position_columns(batch, text_ids, base_offsets[text_ids] + starts) | {
            "bucket": runs.bucket[chunk],
            "grams": runs.grams[chunk],
            "content": to_binary_array(content, sizes_to_offsets(sizes[chunk])),
        }


def _first_occurrences(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[Columns]:
    for batch in rebatch_by_group(batches, "bucket"):
        fragment_counts = np.diff(group_offsets(batch, "bucket"))
        is_singleton = np.repeat(fragment_counts == 1, fragment_counts) & (
            batch["grams"].to_numpy() == 1
        )
        singletons, candidates = batch.filter(is_singleton), batch.filter(~is_singleton)
        window_counts = np.diff(flatten_bytes(singletons["content"])[1]) - length + 1
        yield {name: singletons[name] for name in (*KEY, "start")} | {
            "count": window_counts
        }

        bucket_offsets = group_offsets(candidates, "bucket")
        bucket_bytes = np.diff(flatten_bytes(candidates["content"])[1][bucket_offsets])
        for chunk in slice_by_weight(bucket_bytes, _REFINE_BATCH_SIZE):
            yield _refine_buckets(
                candidates[bucket_offsets[chunk.start] : bucket_offsets[chunk.stop]],
                length,
            )


def _refine_buckets(fragments: pa.RecordBatch, length: int) -> Columns:
    """Return the first occurrence of each distinct window, as runs of consecutive windows."""
    fragments = fragments.take(
        np.lexsort(to_numpy_columns(fragments, "start", *reversed(KEY)))
    )
    data, offsets = flatten_bytes(fragments["content"])
    is_first = np.zeros(len(data), bool)
    is_first[concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    is_first[find_repeat_positions(data, offsets, length)] = False
    starts, stops = find_true_runs(is_first, offsets)
    fragment_idx = np.searchsorted(offsets, starts, "right") - 1
    doc_positions = (
        fragments["start"].to_numpy()[fragment_idx] + starts - offsets[fragment_idx]
    )
    return _position_columns(fragments, fragment_idx, doc_positions) | {
        "count": stops - starts
    }


def _covered_bytes(length: int, documents: pa.StructArray) -> Columns:
    """Return each document's duplicate byte ranges as alternating start and end offsets."""
    bounds = []
    for run_lists in documents.flatten():
        doc_idx, start, count, *_ = _unnest(run_lists)
        bounds += [doc_idx << 32 | start, doc_idx << 32 | start + count]
    # First occurrences lie within candidate runs, so pairs of sorted bounds delimit the duplicates.
    starts, stops = np.sort(np.concatenate(bounds)).reshape(-1, 2).T
    starts, stops = starts[stops > starts], stops[stops > starts] + length - 1
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > stops[:-1]
    merged = np.column_stack(
        [starts[is_span_start], stops[np.roll(is_span_start, -1)]]
    ).ravel()
    offsets = np.searchsorted(merged >> 32, np.arange(len(documents) + 1))
    return {"bounds": to_list_array(merged & 0xFFFFFFFF, offsets)}


def _remove_spans(documents: pa.StructArray) -> Columns:
    texts, bounds = documents.flatten()
    data, offsets = flatten_bytes(texts)
    span_counts = bounds.value_lengths().fill_null(0).to_numpy() // 2
    starts, ends = bounds.flatten().to_numpy().reshape(-1, 2).T
    keep_mask = np.ones(len(data), bool)
    keep_mask[
        concat_ranges(offsets[segment_ids(span_counts)] + starts, ends - starts)
    ] = False
    span_offsets = sizes_to_offsets(span_counts)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {
        "removed": to_list_array(spans, span_offsets),
        "kept_bytes": to_binary_array(
            data[keep_mask], offsets - sizes_to_offsets(ends - starts)[span_offsets]
        ),
    }


def _unnest(lists: pa.ListArray) -> list[np.ndarray]:
    """Explode lists of numeric structs into parent row indices followed by one array per field."""
    row_idx = segment_ids(lists.value_lengths().fill_null(0).to_numpy())
    return [
        row_idx,
        *(field.to_numpy().astype(np.int64) for field in lists.flatten().flatten()),
    ]
