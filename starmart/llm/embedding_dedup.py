"""Find near-duplicate embeddings, using binary codes to prune pairs before exact cosine checks.

1. Deduplicate identical vectors, keeping the number of copies as a weight.
2. Quantize each vector to a binary code and correction factor, and assign it a bucket in each of
   several random-hyperplane LSH tables. Hash width grows with the corpus to keep bucket size stable.
3. Shuffle only the codes to the buckets. Prune vectors whose confidence bounds rule out any match.
4. Join the rest back to their full vectors and compute exact similarity for the candidate pairs.

Oversized buckets are split into tiles of bounded size. Tiles emit counts and a spanning forest
instead of all pairs, and a pair is counted only in the first table where it collides. Vectors within
half the threshold angle of a dense cluster's centroid form a *clique*: all pairs match, so they need
no comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    component_labels,
    mix64,
    slice_by_weight,
)
from starmart.llm.binary_codes import QuantizedVectors
from starmart.llm.corpus import KEY, KEY_TYPE, Corpus, with_group_aggregates
from starmart.llm.storage import workspace
from starmart.llm.tasks import (
    Columns,
    iter_groups,
    colocate_by_key,
    map_batches,
    to_numpy_columns,
    slice_batches,
)
from starmart.operators.components import find_connected_components
from starmart.operators.joins import prepare_for_skew_join
from starmart.sources.scratch import ScratchDir, save
from starmart.sources.tables import create_small_df

_TILE_KEYS = ("bucket", "low", "high")
_TILE_MEMBER_COLUMNS = (*_TILE_KEYS, "block", "table", "clique", *KEY)
_TILE_MEMBER_SCHEMA = ", ".join(f"{name} bigint" for name in _TILE_MEMBER_COLUMNS)
_INDEX_SCHEMA = (
    "id bigint, variant bigint, weight bigint, content array<double>, buckets array<bigint>, "
    "signs binary, factor float, levels binary, step float"
)

_NO_CLIQUE = 0
_MAX_BATCH_ELEMENTS = 1 << 18


@dataclass(frozen=True)
class _SearchConfig:
    threshold: float
    deviations: float
    bits: int
    tables: int
    seed: int


def find_similar_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.9,
    recall: float = 0.995,
    deviations: float = 4.0,
    bucket_rows: int = 128,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``.

    Pairs below the threshold are never linked. A pair exactly at the threshold shares a bucket with
    probability ``recall``, and more similar pairs with higher probability. Confidence bounds are
    ``deviations`` standard deviations wide. Adds these columns, replacing any with the same name:

    - ``n_links``: the number of other vectors directly linked to this one.
    - ``component_id``: the lowest ID in the vector's connected component, including its own.
    - ``kept``: whether this is the first vector of its component in ID order.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Empty input returns no rows. Null IDs sort last, and
    ties on ID are broken by a hash of the vector. Rows with the same ID and vector count once.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1")
    corpus = Corpus.of(vectors, id_column, F.col(vector_column).cast("array<double>"))
    valid_vectors = corpus.rows.filter(_is_finite_nonzero(F.col("content")))
    valid_vectors = (
        valid_vectors
        if corpus.has_unique_ids
        else valid_vectors.dropDuplicates(list(KEY))
    )
    fingerprints = {
        "print_high": F.xxhash64("content"),
        "print_low": F.xxhash64(F.lit(1), "content"),
    }
    aggregates = {"node": (F.min, F.struct(*KEY)), "weight": (F.sum, F.lit(1))}

    with workspace(vectors.sparkSession) as scratch:
        fingerprinted = valid_vectors.withColumns(fingerprints).drop("content")
        duplicate_groups = scratch.materialize(
            with_group_aggregates(fingerprinted, list(fingerprints), aggregates)
        )
        representatives = duplicate_groups.filter(
            F.col("node") == F.struct(*KEY)
        ).select(*KEY, "weight")
        bits = (representatives.count() // bucket_rows).bit_length()
        search = _SearchConfig(
            threshold,
            deviations,
            bits,
            _required_hash_tables(threshold, bits, recall),
            seed,
        )
        index = map_batches(
            valid_vectors.join(representatives, list(KEY)),
            _encode,
            _INDEX_SCHEMA,
            search,
        )
        index = scratch.materialize(index)

        cliques = _find_cliques(index, threshold, 4 * bucket_rows, scratch)
        tiles = _build_tiles(index, cliques, bucket_rows, scratch)
        candidates = map_batches(
            colocate_by_key(tiles, *_TILE_KEYS), _screen, _TILE_MEMBER_SCHEMA, search
        )
        candidates = candidates.join(index, list(KEY))
        schema = f"node {KEY_TYPE}, lower {KEY_TYPE}, links bigint"
        edges = map_batches(
            colocate_by_key(candidates, *_TILE_KEYS), _link, schema, search
        )
        edges = scratch.materialize(edges.unionByName(cliques.select(edges.columns)))

        degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
        roots = find_connected_components(
            edges.filter("lower < node").select("node", "lower"), scratch
        )
        components = duplicate_groups.join(degrees, "node", "left").join(
            roots, "node", "left"
        )
        n_links = (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")
        components = components.select(
            *KEY, n_links, F.coalesce("root", "node").alias("root")
        )
        components = save(components.filter("n_links > 0"))
    return corpus.with_components(components, "n_links")


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _required_hash_tables(threshold: float, bits: int, recall: float) -> int:
    """Return the number of LSH tables needed to reach ``recall`` at ``threshold``.

    A random hyperplane separates two vectors with probability ``angle / pi``.
    """
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)) if bits else 1


def _find_cliques(
    index: DataFrame, threshold: float, max_bucket_rows: int, scratch: ScratchDir
) -> DataFrame:
    """Return each ``node`` in a ``clique``, its ``links`` count and the lowest member as ``lower``.

    Each vector in an oversized bucket is assigned to its largest bucket (``home``). That bucket is
    then remapped to the most common ``home`` among its members, so that a cluster of
    near-duplicates shares a single centroid.
    """
    memberships = index.select(*KEY, F.explode("buckets").alias("bucket"))
    oversized_buckets = scratch.materialize(
        memberships.groupBy("bucket").count().filter(F.col("count") > max_bucket_rows)
    )
    if oversized_buckets.isEmpty():
        schema = f"node {KEY_TYPE}, clique bigint, lower {KEY_TYPE}, links bigint"
        return create_small_df(scratch.spark, [], schema)
    memberships = memberships.join(oversized_buckets, "bucket")
    primary_buckets = memberships.groupBy(*KEY).agg(
        F.expr("max(struct(count, bucket)).bucket AS home")
    )
    votes = (
        memberships.join(primary_buckets, list(KEY))
        .groupBy("bucket", "home")
        .count()
        .groupBy("bucket")
    )
    bucket_to_clique = votes.agg(F.expr("max(struct(count, home)).home")).toDF(
        "home", "clique"
    )
    members = primary_buckets.join(
        prepare_for_skew_join(bucket_to_clique), "home"
    ).join(index, list(KEY))
    members = scratch.materialize(members.select(*KEY, "clique", "weight", "content"))

    # Sum as integers so the centroid is deterministic regardless of aggregation order.
    coordinates = members.select("clique", F.posexplode("content")).groupBy(
        "clique", "pos"
    )
    sums = coordinates.agg(F.expr("double(sum(bigint(col * 1e6))) AS total")).groupBy(
        "clique"
    )
    centroids = sums.agg(
        F.expr("sort_array(collect_list(struct(pos, total))).total AS centre")
    )
    norm_product = F.sqrt(_dot("content", "content") * _dot("centre", "centre"))
    is_near_centroid = (
        _dot("content", "centre")
        > (math.cos(math.acos(threshold) / 2) + 1e-9) * norm_product
    )
    inliers = (
        members.join(prepare_for_skew_join(centroids), "clique")
        .filter(is_near_centroid)
        .drop("content", "centre")
    )
    aggregates = {"lower": (F.min, F.struct(*KEY)), "size": (F.sum, F.col("weight"))}
    cliques = with_group_aggregates(
        scratch.materialize(inliers), ["clique"], aggregates
    )
    columns = "struct(id, variant) AS node", "clique", "lower", "size - weight AS links"
    return scratch.materialize(cliques.selectExpr(*columns))


def _dot(left_column: str, right_column: str) -> Column:
    return F.aggregate(
        F.zip_with(left_column, right_column, lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _build_tiles(
    index: DataFrame, cliques: DataFrame, block_rows: int, scratch: ScratchDir
) -> DataFrame:
    """Assign codes to tiles, splitting oversized buckets into blocks with one tile per block pair.

    An oversized bucket's largest clique (``core``) gets separate blocks, which are paired only with
    non-core blocks.
    """
    codes = index.join(cliques.select("node.*", "clique"), list(KEY), "left").select(
        *KEY,
        *QuantizedVectors._fields,
        F.coalesce("clique", F.lit(_NO_CLIQUE)).alias("clique"),
        F.posexplode("buckets").alias("table", "bucket"),
    )
    largest_clique = F.expr(
        f"max(struct(count, clique)) FILTER (WHERE clique != {_NO_CLIQUE}) AS largest"
    )
    clique_sizes = codes.groupBy("bucket", "clique").count().groupBy("bucket")
    oversized_buckets = clique_sizes.agg(
        F.expr("sum(count) AS rows"), largest_clique
    ).filter(f"rows > {2 * block_rows}")
    split_plans = oversized_buckets.selectExpr(
        "bucket",
        "largest.clique AS core",
        f"ceil(nvl(largest.count, 0) / {block_rows}) AS core_blocks",
        f"ceil((rows - nvl(largest.count, 0)) / {block_rows}) AS blocks",
    )
    key_hash = "xxhash64(id, variant)"
    block = F.expr(
        f"if(clique = core, blocks + pmod({key_hash}, core_blocks), pmod({key_hash}, blocks))"
    )
    return (
        codes.join(scratch.materialize(split_plans), "bucket", "left")
        .fillna({"blocks": 1, "core_blocks": 0})
        .withColumns(
            {
                "block": block,
                "met": F.expr("blocks + if(clique = core, 0, core_blocks)"),
            }
        )
        .filter("met > 0")
        .withColumn("other", F.expr("explode(sequence(0, met - 1))"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*_TILE_MEMBER_COLUMNS, *QuantizedVectors._fields)
    )


def _encode(
    batches: Iterable[pa.RecordBatch], search: _SearchConfig
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "content"):
        lengths = batch["content"].value_lengths().to_numpy()
        for dimension in np.unique(lengths):
            rows = batch.filter(lengths == dimension)
            # Scale by a power of two to avoid overflow when squaring, without losing precision.
            values = _to_matrix(rows)
            values = np.ldexp(
                values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
            )
            unit_vectors = values / np.linalg.norm(values, axis=1, keepdims=True)
            codes = QuantizedVectors.of(unit_vectors, search.seed)
            row_offsets = np.arange(len(rows) + 1)
            yield dict(zip(rows.schema.names, rows.columns)) | {
                "content": to_list_array(values.ravel(), dimension * row_offsets),
                "buckets": to_list_array(
                    _compute_lsh_buckets(unit_vectors, search).ravel(),
                    search.tables * row_offsets,
                ),
                "signs": to_binary_array(codes.signs, row_offsets),
                "factor": codes.factor,
                "levels": to_binary_array(codes.levels, row_offsets),
                "step": codes.step,
            }


def _compute_lsh_buckets(unit_vectors: np.ndarray, search: _SearchConfig) -> np.ndarray:
    """Hash the table index, dimension and projection signs into a bucket per vector and table."""
    count, dimension = unit_vectors.shape
    sign_bits = unit_vectors @ _hyperplanes(dimension, search) > 0
    bit_weights = 2 ** np.arange(search.bits, dtype=np.uint64)
    signatures = (
        sign_bits.reshape(count, search.tables, search.bits) * bit_weights
    ).sum(axis=2)
    table_seeds = mix64(
        np.arange(search.tables, dtype=np.uint64) * GOLDEN_RATIO_64 + dimension
    )
    return mix64(signatures + table_seeds).view(np.int64)


@lru_cache(maxsize=4)
def _hyperplanes(dimension: int, search: _SearchConfig) -> np.ndarray:
    rng = np.random.default_rng([search.seed, dimension])
    return rng.normal(size=(dimension, search.tables * search.bits))


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["content"].flatten().to_numpy().reshape(len(batch), -1)


def _candidate_pair_mask(tile: pa.RecordBatch, search: _SearchConfig) -> np.ndarray:
    """Return a mask of the row pairs that need an exact cosine check in this tile."""
    signs, levels = (
        flatten_bytes(tile[name])[0].reshape(len(tile), -1)
        for name in ("signs", "levels")
    )
    factor, step, block, clique = to_numpy_columns(
        tile, "factor", "step", "block", "clique"
    )
    codes = QuantizedVectors(signs, factor, levels.view(np.int8), step)
    group_ids = np.arange(len(tile)) if tile["low"][0] == tile["high"][0] else block
    is_eligible = (group_ids[:, None] != group_ids) & (
        (clique[:, None] != clique) | (clique == _NO_CLIQUE)
    )
    return is_eligible & codes.may_reach(search.threshold, search.deviations)


def _screen(
    batches: Iterable[pa.RecordBatch], search: _SearchConfig
) -> Iterator[Columns]:
    for tile in iter_groups(batches, *_TILE_KEYS):
        if (is_candidate := _candidate_pair_mask(tile, search).any(axis=1)).any():
            yield {
                name: tile[name].filter(is_candidate) for name in _TILE_MEMBER_COLUMNS
            }


def _link(
    batches: Iterable[pa.RecordBatch], search: _SearchConfig
) -> Iterator[Columns]:
    for tile in iter_groups(batches, *_TILE_KEYS):
        tile = tile.take(np.lexsort(to_numpy_columns(tile, *reversed(KEY))))
        left, right = np.nonzero(np.triu(_candidate_pair_mask(tile, search)))
        buckets = tile["buckets"].flatten().to_numpy().reshape(len(tile), -1)
        for earlier_buckets in buckets.T[: tile["table"][0].as_py()]:
            is_new = earlier_buckets[left] != earlier_buckets[right]
            left, right = left[is_new], right[is_new]
        is_match = (
            _cosine_similarities(_to_matrix(tile), left, right) >= search.threshold
        )
        left, right = left[is_match], right[is_match]

        src = np.append(left, right)
        dst = np.append(right, left)
        degrees = np.zeros(len(tile), np.int64)
        np.add.at(degrees, src, tile["weight"].to_numpy()[dst])
        if len(linked_indices := np.flatnonzero(degrees)):
            nodes = tile.select(KEY).to_struct_array()
            roots = component_labels(len(tile), left, right)[linked_indices]
            yield {
                "node": nodes.take(linked_indices),
                "lower": nodes.take(roots),
                "links": degrees[linked_indices],
            }


def _cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    dot_products = np.zeros(len(left))
    norms = np.linalg.norm(vectors, axis=1)
    for chunk in slice_by_weight(
        np.full(len(left), vectors.shape[1]), _MAX_BATCH_ELEMENTS
    ):
        dot_products[chunk] = np.einsum(
            "ij,ij->i", vectors[left[chunk]], vectors[right[chunk]]
        )
    return dot_products / (norms[left] * norms[right])
