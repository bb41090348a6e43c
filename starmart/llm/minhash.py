"""Near-duplicate detection with circulant MinHash (Li and Li, ICML 2022) and exact verification.

1. Deduplicate documents with identical shingle sets.
2. Split signatures into LSH bands, and assign sets that share a band to a candidate group (*hub*).
3. Verify each hub in blocks of bounded size, emitting a spanning forest instead of all matching
   pairs. A few pivot sets are replicated to every block to connect components across blocks.
4. Compare only the sets still outside their hub's largest component against its other blocks.

Every pair that shares a band is therefore either verified or already connected, and a dense
cluster of any size is processed in linear time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import cache, partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    component_labels,
    mix64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    set_fingerprints,
)
from starmart.llm.corpus import (
    KEY,
    KEY_TYPE,
    Corpus,
    threshold_to_fraction,
    spread_join,
    text_of,
    with_group_aggregates,
)
from starmart.llm.storage import workspace
from starmart.llm.tasks import (
    Columns,
    with_computed_columns,
    iter_groups,
    colocate_by_key,
    map_batches,
    to_numpy_columns,
)
from starmart.llm.words import (
    WHITESPACE_TRANSLATION,
    TokenizedBatch,
    deduplicate_hashes_per_text,
)
from starmart.operators.components import find_connected_components
from starmart.sources.scratch import ScratchDir, save

# Size of the shingle hash space that both permutations operate on.
_UNIVERSE_SIZE = 1 << 20
_SHINGLE_BATCH_SIZE = 128

# Target number of shingles and approximate maximum number of sets per block.
_BLOCK_SHINGLES = 1 << 18
_BLOCK_SETS = 256

# Replicating a hub's pivots grows each block by about 1 / _PIVOT_SHARE.
_PIVOT_SHARE = 8

_SHARED_SHINGLE_BATCH_SIZE = 4096


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 64,
    band_rows: int = 8,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words yields one shingle. Every match is verified on the full sets of 64-bit
    shingle hashes. LSH misses a pair with similarity ``s`` with a probability of about
    ``(1 - s**band_rows)**bands``, which is below 0.00001 for the defaults. The following columns
    are added to every row, replacing any with the same name:

    - ``n_shingles``: the number of distinct shingles.
    - ``component_id``: the lowest ID in the document's connected component, including its own.
    - ``kept``: whether the document is the first in its component.

    Null, empty and blank texts never match, and empty input produces empty output. Null IDs sort
    last, and ties on ID are broken by text hash. Rows with the same ID and text hash are treated
    as one document and get the same result.
    """
    if min(shingle_words, bands, band_rows) < 1:
        raise ValueError("Shingles, signatures and bands cannot be empty")
    corpus = Corpus.of(docs, id_column, text_of(text_column))
    verify_fn = partial(
        _verify_tiles,
        shingle_words=shingle_words,
        threshold=threshold_to_fraction(threshold),
    )
    sketch_fn = partial(_compute_sketches, shingle_words, bands, band_rows, seed)
    schema = (
        "n_shingles bigint, print_high bigint, print_low bigint, buckets array<bigint>"
    )

    with workspace(docs.sparkSession) as scratch:
        sketches = with_computed_columns(
            corpus.rows, F.col("content"), sketch_fn, schema
        ).drop("content")
        sketches = scratch.materialize(sketches.filter("n_shingles > 0"))
        fingerprints = sketches.drop("buckets")
        fingerprints = (
            fingerprints if corpus.has_unique_ids else fingerprints.distinct()
        )
        min_key_agg = {"node": (F.min, F.struct(*KEY))}
        fingerprints = with_group_aggregates(
            fingerprints, ["print_high", "print_low"], min_key_agg
        )
        fingerprints = scratch.materialize(fingerprints)

        distinct_sets = fingerprints.filter(F.col("node") == F.struct(*KEY))
        members = scratch.materialize(
            _merge_buckets_into_hubs(sketches, scratch).join(
                distinct_sets, "print_high"
            )
        )
        members = scratch.materialize(
            members.join(corpus.documents(members), list(KEY))
        )
        roots = _find_components(members, verify_fn, scratch)
        components = spread_join(fingerprints, roots, "node", "left")
        components = save(
            components.select(
                *KEY, "n_shingles", F.coalesce("root", "node").alias("root")
            )
        )
    return corpus.with_components(components, "n_shingles")


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array with per-text offsets."""
    words = TokenizedBatch.of(texts, WHITESPACE_TRANSLATION)
    pad_size = shingle_words - 1
    # Zero-pad each text so shingles never cross text boundaries and short texts fill one shingle.
    starts = words.offsets[:-1] + pad_size * np.arange(len(texts))
    padded = np.zeros(words.offsets[-1] + pad_size * len(texts), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    shingles = np.zeros(len(padded) - pad_size, np.uint64)
    for word_idx in range(shingle_words):
        shingles = (
            shingles * GOLDEN_RATIO_64 + padded[word_idx : word_idx + len(shingles)]
        )
    counts = np.maximum(words.counts - pad_size, words.counts > 0)
    return deduplicate_hashes_per_text(
        mix64(shingles[concat_ranges(starts, counts)]), sizes_to_offsets(counts)
    )


def circulant_signatures(
    shingles: np.ndarray, offsets: np.ndarray, size: int, seed: int
) -> np.ndarray:
    """Compute a MinHash signature of length ``size`` for each shingle set.

    The first permutation shuffles the hash space. Element ``k`` is the minimum under the second
    permutation, circularly shifted by ``k``, so a shingle's values form one contiguous slice.
    """
    initial_perm, shifted_perms = _permutations(size, seed)
    positions = initial_perm[shingles % _UNIVERSE_SIZE]
    signatures = np.full((len(offsets) - 1, size), _UNIVERSE_SIZE, np.uint32)
    for signature, start, stop in zip(
        signatures, offsets[:-1].tolist(), offsets[1:].tolist()
    ):
        for i in range(start, stop, _SHINGLE_BATCH_SIZE):
            values = shifted_perms[positions[i : min(i + _SHINGLE_BATCH_SIZE, stop)]]
            np.minimum(signature, values.min(axis=0), out=signature)
    return signatures


@cache
def _permutations(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    first, second = (
        rng.permutation(_UNIVERSE_SIZE).astype(np.uint32) for _ in range(2)
    )
    return first, sliding_window_view(
        np.resize(second, _UNIVERSE_SIZE + size - 1), size
    )


def _compute_sketches(
    shingle_words: int, bands: int, band_rows: int, seed: int, texts: pa.Array
) -> Columns:
    shingles, offsets = shingle_sets(texts, shingle_words)
    signatures = circulant_signatures(shingles, offsets, bands * band_rows, seed)
    multipliers = mix64(np.arange(1, bands * band_rows + 1, dtype=np.uint64))
    buckets = ((signatures + 1) * multipliers).reshape(-1, band_rows).sum(axis=1)
    return set_fingerprints(shingles, offsets) | {
        "n_shingles": np.diff(offsets),
        "buckets": to_list_array(
            buckets.view(np.int64), bands * np.arange(len(offsets))
        ),
    }


def _merge_buckets_into_hubs(sketches: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return (``hub``, ``print_high``) pairs such that sets sharing an LSH bucket share a hub.

    Each bucket is labelled with its lowest set fingerprint, then merged into that set's lowest hub.
    Merging only once combines related buckets without chaining random collisions into a huge group.
    """
    banded = sketches.select(*KEY, "print_high", F.explode("buckets").alias("bucket"))
    min_max_aggs = F.min("print_high").alias("hub"), F.max("print_high").alias(
        "highest"
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(*min_max_aggs)
        .filter("hub < highest")
        .drop("highest")
    )
    members = spread_join(banded, scratch.materialize(shared_buckets), "bucket")
    members = scratch.materialize(members.select("hub", "print_high").distinct())
    hub_mapping = members.groupBy("print_high").agg(F.min("hub")).toDF("hub", "into")
    remapped = spread_join(members, hub_mapping, "hub", by=["print_high"])
    return remapped.select(F.col("into").alias("hub"), "print_high").distinct()


def _find_components(
    members: DataFrame, verify_fn: partial, scratch: ScratchDir
) -> DataFrame:
    """Return the ``root`` of every non-root ``node`` in the graph of verified matches."""
    hub_aggs = _block_count().alias("blocks"), F.min("print_high").alias("lowest")
    hub_stats = scratch.materialize(members.groupBy("hub").agg(*hub_aggs))
    members = spread_join(members, hub_stats, "hub")
    is_pivot = F.pmod("print_high", F.col("blocks") * _PIVOT_SHARE) == 0
    is_pivot |= F.col("print_high") == F.col("lowest")
    blocks = F.when(is_pivot, _all_partitions("blocks")).otherwise(
        F.array(_assign_partition("blocks"))
    )
    block_members = members.select(
        "hub", "node", "content", F.explode(blocks).alias("block")
    )
    self_join_columns = {"lane": F.lit(0), "asks": F.lit(True), "answers": F.lit(True)}
    roots = find_connected_components(
        verify_fn(block_members.withColumns(self_join_columns)), scratch
    )

    if hub_stats.filter("blocks > 1").isEmpty():
        return roots
    multi_block_members = members.filter("blocks > 1").join(roots, "node", "left")
    multi_block_members = multi_block_members.withColumn(
        "node", F.coalesce("root", "node")
    )
    tiles = _build_comparison_tiles(scratch.materialize(multi_block_members), scratch)
    merged_roots = find_connected_components(verify_fn(tiles), scratch)
    remapped = spread_join(
        roots, merged_roots.toDF("root", "above"), "root", "left", by=["node"]
    )
    return remapped.select(
        "node", F.coalesce("above", "root").alias("root")
    ).unionByName(merged_roots)


def _build_comparison_tiles(members: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Partition sets outside each hub's largest component and pair each ``lane`` with every block."""
    sizes = members.groupBy("hub", "node").count()
    largest_components = sizes.groupBy("hub").agg(
        F.max(F.struct("count", "node"))["node"].alias("main")
    )
    remaining = scratch.materialize(
        spread_join(members, largest_components, "hub").filter("node != main")
    )
    lane_counts = scratch.materialize(
        remaining.groupBy("hub").agg(_block_count().alias("lanes"))
    )

    def assign_tiles(
        df: DataFrame, lane: Column, block: Column, is_probe: bool
    ) -> DataFrame:
        tiled = spread_join(df, lane_counts, "hub").select(
            "hub", "node", "content", lane.alias("lane"), block.alias("block")
        )
        return tiled.withColumns(
            {"asks": F.lit(is_probe), "answers": F.lit(not is_probe)}
        )

    probes = assign_tiles(
        remaining,
        _assign_partition("lanes"),
        F.explode(_all_partitions("blocks")),
        is_probe=True,
    )
    candidates = assign_tiles(
        members,
        F.explode(_all_partitions("lanes")),
        _assign_partition("blocks"),
        is_probe=False,
    )
    return probes.unionByName(candidates)


def _block_count() -> Column:
    weight = F.greatest("n_shingles", F.lit(_BLOCK_SHINGLES // _BLOCK_SETS))
    return F.ceil(F.sum(F.least(weight, F.lit(_BLOCK_SHINGLES // 2))) / _BLOCK_SHINGLES)


def _assign_partition(count: str) -> Column:
    return F.pmod("print_low", F.col(count))


def _all_partitions(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _verify_tiles(
    tiles: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    schema = f"node {KEY_TYPE}, lower {KEY_TYPE}"
    partitioned = colocate_by_key(tiles, "hub", "lane", "block")
    return map_batches(partitioned, _spanning_links, schema, shingle_words, threshold)


def _spanning_links(
    batches: Iterable[pa.RecordBatch], shingle_words: int, threshold: Fraction
) -> Iterator[Columns]:
    for tile in iter_groups(batches, "hub", "lane", "block"):
        shingles, offsets = shingle_sets(tile["content"], shingle_words)
        probes, candidates = map(
            np.flatnonzero, to_numpy_columns(tile, "asks", "answers")
        )
        overlap = _intersection_sizes(shingles, offsets, probes, candidates)
        sizes = np.diff(offsets)
        union = sizes[probes, None] + sizes[candidates] - overlap
        left, right = np.nonzero(
            overlap * threshold.denominator >= union * threshold.numerator
        )

        keys = np.column_stack([field.to_numpy() for field in tile["node"].flatten()])
        _, node_rows, node_ids = np.unique(
            keys, axis=0, return_index=True, return_inverse=True
        )
        roots = component_labels(
            len(node_rows), node_ids[probes[left]], node_ids[candidates[right]]
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        if len(non_roots):
            nodes = tile["node"].take(node_rows)
            yield {"node": nodes.take(non_roots), "lower": nodes.take(roots[non_roots])}


def _intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each left/right pair of sets. Not valid for self-pairs."""
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    set_ids = segment_ids(np.diff(offsets))[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _SHARED_SHINGLE_BATCH_SIZE):
        batch = slice(
            *np.searchsorted(columns, [start, start + _SHARED_SHINGLE_BATCH_SIZE])
        )
        incidence = np.zeros(
            (len(offsets) - 1, columns[batch][-1] - start + 1), np.float32
        )
        incidence[set_ids[batch], columns[batch] - start] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlap
