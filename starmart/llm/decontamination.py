"""Detect benchmark contamination in a corpus with one scan of each text per automaton.

Texts are tokenized into words: A-Z is lower-cased, and every non-alphanumeric ASCII character is a
delimiter. All word n-grams (windows) of the benchmark's questions and answers are compiled into an
Aho-Corasick automaton, one for each part of a large benchmark. The automata are compiled and
memory-mapped in Spark tasks. The corpus is neither shuffled nor joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.aho_corasick import Automaton
from starmart.llm.arrays import (
    to_list_array,
    segment_ids,
    concat_ranges,
    segment_sums,
    find_true_runs,
)
from starmart.llm.corpus import text_of
from starmart.llm.storage import MappedArrays
from starmart.llm.tasks import (
    Columns,
    with_computed_columns,
    iter_groups,
    colocate_by_key,
    map_batches,
)
from starmart.llm.words import PUNCTUATION_TRANSLATION, TokenizedBatch
from starmart.sources.files import qualify_path
from starmart.sources.scratch import get_checkpoint_dir

_SCHEMA = "n_words bigint, n_hit bigint, items array<string>, spans array<struct<start: int, end: int>>"

# The automaton scan is vectorized across all lanes of a slice, so larger slices are more efficient.
_SLICE_BYTES = 2 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    min_hit_percent: int = 5,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_columns: Sequence[str] = ("text",),
    automaton_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the benchmark.

    Each of the ``item_columns``, such as a question and its answer, is split into sliding windows
    of ``window_words`` words; a shorter text forms a single window. A document word counts as a hit
    if any window match covers it. Adds these columns, replacing any with the same name:

    - ``n_words`` and ``n_hit``: the total word count and the number of hits.
    - ``items``: the distinct IDs of the items with a matching window, as sorted strings.
    - ``spans``: runs of consecutive hits, as end-exclusive code point offsets in the original text.
    - ``contaminated``: true if there are hits and they cover at least ``min_hit_percent`` of words.

    Null and empty texts have no words in either input. An item with a null ID produces hits but is
    omitted from ``items``. Each row is evaluated independently and in full, so duplicate rows get
    the same result, and empty input returns no rows. A benchmark with over ``automaton_bytes`` of
    text is compiled in parts of about that size, which bounds task memory without affecting the
    result. Each text is still read and tokenized once, and its words are scanned once per part.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.select(
        F.col(item_id_column).cast("string").alias("item"),
        F.explode(F.array(*map(text_of, item_columns))).alias("text"),
    ).distinct()
    text_bytes = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    part_count = -(-text_bytes // automaton_bytes)
    part_id = F.pmod(F.xxhash64("item", "text"), F.lit(part_count))
    partitioned_items = colocate_by_key(items.withColumn("part", part_id), "part")
    spark = benchmark.sparkSession
    folder = qualify_path(spark, get_checkpoint_dir(spark))
    part_paths = map_batches(
        partitioned_items, _compile_parts, "path string", window_words, folder
    )
    parts = [MappedArrays(row.path).distribute(spark) for row in part_paths.collect()]

    scanned_docs = with_computed_columns(
        docs, text_of(text_column), partial(_scan_texts, parts), _SCHEMA, _SLICE_BYTES
    )
    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    return scanned_docs.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words)
    )


def _compile_parts(
    batches: Iterable[pa.RecordBatch], window_words: int, folder: str
) -> Iterator[Columns]:
    for items in iter_groups(batches, "part"):
        yield {
            "path": [
                MappedArrays.write(folder, _compile_automaton(items, window_words)).path
            ]
        }


def _compile_automaton(items: pa.RecordBatch, window_words: int) -> Columns:
    words = TokenizedBatch.of(items["text"], PUNCTUATION_TRANSLATION)
    window_sizes = np.minimum(words.counts, window_words)
    window_counts = np.where(window_sizes > 0, words.counts - window_sizes + 1, 0)
    item_indices = segment_ids(window_counts)
    automaton = Automaton.of(
        words.hashes(),
        concat_ranges(words.offsets[:-1], window_counts),
        window_sizes[item_indices],
    )
    return automaton._asdict() | {
        "window_items": item_indices,
        "item_ids": items["item"],
    }


def _scan_texts(parts: Sequence[MappedArrays], texts: pa.Array) -> Columns:
    words = TokenizedBatch.of(texts, PUNCTUATION_TRANSLATION)
    hashes = words.hashes()
    coverage_deltas = np.zeros(len(hashes) + 1, np.int64)
    matched_items: list[set[str | None]] = [set() for _ in range(len(texts))]
    for part in parts:
        arrays = part.open()
        window_items = arrays.pop("window_items")
        item_ids = arrays.pop("item_ids")
        automaton = Automaton(**arrays)
        match_ends, states = automaton.scan(hashes, words.offsets)
        np.add.at(coverage_deltas, match_ends + 1 - automaton.depth[states], 1)
        np.add.at(coverage_deltas, match_ends + 1, -1)

        match_to_text = np.searchsorted(words.offsets, match_ends, "right") - 1
        match_to_text, states = _distinct_pairs(match_to_text, states)
        window_indices, match_indices = automaton.patterns_of(states)
        text_indices, item_indices = _distinct_pairs(
            match_to_text[match_indices], window_items[window_indices]
        )
        for text_idx, item_id in zip(
            text_indices.tolist(), item_ids.take(item_indices).to_pylist()
        ):
            matched_items[text_idx].add(item_id)

    is_hit = np.cumsum(coverage_deltas[:-1]) > 0
    return {
        "n_words": words.counts,
        "n_hit": segment_sums(is_hit, words.offsets),
        "items": [sorted(ids - {None}) for ids in matched_items],
        "spans": _to_original_spans(words, is_hit),
    }


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def _to_original_spans(words: TokenizedBatch, is_hit: np.ndarray) -> pa.ListArray:
    """Convert runs of matched words to code point offsets in the original texts."""
    run_starts, run_ends = find_true_runs(is_hit, words.offsets)
    text_start = words.text_offsets[
        np.searchsorted(words.offsets, run_starts, "right") - 1
    ]
    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
    byte_offsets = np.stack(
        [text_start, words.starts[run_starts], words.ends[run_ends - 1]]
    )
    base, start, end = byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
    spans = pa.StructArray.from_arrays([start - base, end - base], ["start", "end"])
    return to_list_array(spans, np.searchsorted(run_starts, words.offsets))
