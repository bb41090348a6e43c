"""Remove exact and near-duplicate lines using an exact set-similarity join.

1. Count token frequencies across the corpus and sort each line's tokens rarest first.
2. Deduplicate lines with identical token sets, keeping the earliest.
3. Self-join the remaining lines on their prefix tokens, applying the filters in ``prefix_filter``.
4. Join the candidate pairs back to their text and compute Jaccard similarity on the words.

One match is enough to remove a line, so each line is first verified against only its best
candidate. Only unmatched lines with unchecked candidates are retried, with a higher limit. This
avoids generating all pairs in a large group of similar lines without missing any match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix64,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from starmart.llm.corpus import KEY, Corpus, threshold_to_fraction, text_of
from starmart.llm.prefix_filter import (
    POSTING_TYPES,
    NUM_TIERS,
    Postings,
    compute_line_signatures,
    find_earlier_candidates,
    fold_bitmaps,
    min_match_size,
    size_tier,
    token_keys,
)
from starmart.llm.storage import workspace
from starmart.llm.tasks import (
    Columns,
    with_computed_columns,
    iter_groups,
    colocate_by_key,
    map_batches,
    to_numpy_columns,
    slice_batches,
)
from starmart.llm.words import WHITESPACE_TRANSLATION, TokenizedBatch
from starmart.operators.unions import union_all
from starmart.sources.scratch import ScratchDir, save

_LINE_KEY = (*KEY, "line")
_EARLIER_LINE_KEY = tuple(f"earlier_{name}" for name in _LINE_KEY)
_LINE_SCHEMA = "id bigint, variant bigint, line int"
_SIGNATURE_SCHEMA = f"{_LINE_SCHEMA}, size int, prefix binary, bitmap binary, print_high bigint, print_low bigint"
_POSTINGS_SCHEMA = "shard bigint, tier int, " + ", ".join(
    f"{name} binary" for name in Postings._fields
)

# A line with unchecked candidates also emits a sentinel row whose earlier line is _UNFINISHED.
_CANDIDATE_PAIR_SCHEMA = (
    f"{_LINE_SCHEMA}, earlier_id bigint, earlier_variant bigint, earlier_line int"
)
_UNFINISHED = -1

# Average postings per shard, and the posting list length above which a token is salted across shards.
_SHARD_POSTINGS = 200_000
_LIST_POSTINGS = 32_768

# Frequencies are quantized to one byte on a log scale with this many steps per doubling.
_STEPS_PER_DOUBLING = 5
_STRIPE_SLOTS = 1 << 14

_FIRST_REACH = 512
_CANDIDATE_GROWTH_FACTOR = 16


def remove_similar_lines(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    frequency_slots: int = 1 << 22,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines whose word-level Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are split on line feeds and words on ASCII whitespace, with A-Z lower-cased. Lines are
    ordered by document ID, then position; an earlier line counts even if it is itself removed.
    Blank lines are always kept. Adds these columns, replacing any with the same name:

    - ``n_lines``: the number of non-blank lines.
    - ``removed_lines``: the zero-based positions of the removed lines, counting blank lines.
    - ``kept_text``: the remaining lines, unchanged; null if the text is null.

    Empty input returns no rows. Null IDs sort last, and ties on ID are broken by a hash of the
    text. Rows with the same ID and text count as one document and get the same result. The
    broadcast token frequency table takes ``frequency_slots`` bytes; its size affects only speed.
    """
    corpus = Corpus.of(docs, id_column, text_of(text_column))
    ratio = threshold_to_fraction(threshold)
    with workspace(docs.sparkSession) as scratch:
        frequencies = _broadcast_frequencies(
            corpus.rows, "content", _word_keys, frequency_slots
        )
        signatures = map_batches(
            corpus.rows, _describe, _SIGNATURE_SCHEMA, frequencies, ratio
        )
        earliest = F.min(F.struct(*_LINE_KEY, "size", "prefix", "bitmap")).alias(
            "earliest"
        )
        deduplicated = signatures.groupBy("print_high", "print_low").agg(earliest)
        lines = scratch.materialize(deduplicated.select("earliest.*"))

        near_duplicates = _find_similar_lines(
            corpus, lines, ratio, frequency_slots, scratch
        )
        retained_lines = lines.join(near_duplicates, list(_LINE_KEY), "left_anti")
        retained_lines = save(
            retained_lines.groupBy(*KEY).agg(F.collect_list("line").alias("lines"))
        )

    joined_docs, result_column = corpus.with_results(retained_lines)
    rewrite_input = F.struct(
        F.col(text_column).cast("string").cast("binary"), F.col(result_column)["lines"]
    )
    schema = "n_lines bigint, removed_lines array<int>, kept_text string"
    return with_computed_columns(
        joined_docs, rewrite_input, _rewrite_documents, schema
    ).drop(result_column)


@dataclass(frozen=True)
class _JoinPass:
    """Sharding settings and search limits for one pass of the similarity join.

    In the first pass, every line probes within its own salt. Later passes emit postings only for
    the ``wanted`` tokens, and each probe line scans all salts and all entries.
    """

    threshold: Fraction
    shards: int
    list_lengths: Broadcast
    longest_list: int
    reach: int | None
    picks: int = 1
    wanted: Broadcast | None = None

    def salts(self, keys: np.ndarray) -> np.ndarray:
        levels = self.list_lengths.value
        lengths = 2 ** ((np.arange(256) - 1) / _STEPS_PER_DOUBLING)
        return np.ceil(lengths / self.longest_list).astype(np.int64)[
            levels[keys % len(levels)]
        ]


def _find_similar_lines(
    corpus: Corpus,
    lines: DataFrame,
    threshold: Fraction,
    slots: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the keys of the deduplicated ``lines`` that are similar to an earlier line."""
    line_count, prefix_bytes = lines.agg(
        F.count("*"), F.sum(F.length("prefix"))
    ).first()
    partition_count = int(scratch.spark.conf.get("spark.sql.shuffle.partitions"))
    shard_count = max(2 * partition_count, (prefix_bytes or 0) // 4 // _SHARD_POSTINGS)
    list_lengths = _broadcast_frequencies(lines, "prefix", _prefix_keys, slots)
    current = _JoinPass(
        threshold, shard_count, list_lengths, _LIST_POSTINGS, _FIRST_REACH
    )
    join_input = lines.withColumn("asks", F.lit(True))
    matches = []
    while True:
        postings = map_batches(join_input, _post, _POSTINGS_SCHEMA, current)
        postings = postings.repartition("shard").sortWithinPartitions("shard", "tier")
        candidates = scratch.materialize(
            map_batches(postings, _search, _CANDIDATE_PAIR_SCHEMA, current).distinct()
        )
        is_pair = F.col("earlier_line") != _UNFINISHED
        matches.append(
            _verify_candidates(corpus, candidates.filter(is_pair), threshold, scratch)
        )

        pending_lines = candidates.filter(~is_pair).join(
            matches[-1], list(_LINE_KEY), "left_anti"
        )
        pending_lines = scratch.materialize(pending_lines.select(*_LINE_KEY))
        if not (pending_count := pending_lines.count()):
            return union_all(matches)
        probe_lines = scratch.materialize(
            lines.join(pending_lines, list(_LINE_KEY), "left_semi")
        )
        probe_frequencies = _broadcast_frequencies(
            probe_lines, "prefix", _prefix_keys, slots
        )
        # Fewer pending lines allow more candidates each: total pairs stay proportional to line count.
        max_candidates = _CANDIDATE_GROWTH_FACTOR * max(
            current.picks, line_count // pending_count
        )
        current = replace(
            current, reach=None, picks=max_candidates, wanted=probe_frequencies
        )
        join_sides = (
            lines.withColumn("asks", F.lit(False)),
            probe_lines.withColumn("asks", F.lit(True)),
        )
        join_input = union_all(join_sides)


def _verify_candidates(
    corpus: Corpus, pairs: DataFrame, threshold: Fraction, scratch: ScratchDir
) -> DataFrame:
    """Return the later line's key for each pair whose exact Jaccard similarity meets the threshold."""
    line_keys = pairs.select(*_LINE_KEY).union(pairs.select(*_EARLIER_LINE_KEY))
    exploded_lines = F.posexplode(F.split("content", "\n")).alias("line", "words")
    texts = (
        corpus.documents(line_keys)
        .select(*KEY, exploded_lines)
        .join(line_keys, list(_LINE_KEY), "left_semi")
    )
    texts = scratch.materialize(
        texts.withColumn("words", F.col("words").cast("binary"))
    )
    text_pairs = pairs.join(texts, list(_LINE_KEY)).join(
        texts.toDF(*_EARLIER_LINE_KEY, "other"), list(_EARLIER_LINE_KEY)
    )
    return scratch.materialize(
        map_batches(text_pairs, _confirm, _LINE_SCHEMA, threshold)
    )


def _broadcast_frequencies(
    df: DataFrame, column: str, keys_of: Callable[[pa.Array], np.ndarray], slots: int
) -> Broadcast:
    """Broadcast key counts indexed by ``key % slots``: 0 if absent, else 1 plus a scaled log count."""
    schema = "stripe bigint, slots binary, counts binary"
    partial_counts = map_batches(
        df.select(column), _count_keys, schema, column, keys_of, slots
    )
    stripes = map_batches(
        colocate_by_key(partial_counts, "stripe"),
        _add_counts,
        "stripe bigint, levels binary",
    )
    levels = np.zeros(slots + _STRIPE_SLOTS, np.uint8)
    for stripe, values in stripes.collect():
        levels[stripe * _STRIPE_SLOTS :][:_STRIPE_SLOTS] = np.frombuffer(
            values, np.uint8
        )
    return df.sparkSession.sparkContext.broadcast(levels[:slots])


def _word_keys(texts: pa.Array) -> np.ndarray:
    return token_keys(TokenizedBatch.of(texts, WHITESPACE_TRANSLATION).hashes())


def _prefix_keys(prefixes: pa.Array) -> np.ndarray:
    return flatten_bytes(prefixes)[0].view(np.uint32)


def _count_keys(
    batches: Iterable[pa.RecordBatch], column: str, keys_of: Callable, slots: int
) -> Iterator[Columns]:
    counts = np.zeros(slots, np.uint32)
    for batch in slice_batches(batches, column):
        np.add.at(counts, keys_of(batch[column]) % slots, np.uint32(1))
    used_slots = np.flatnonzero(counts)
    stripes, local_slots = np.divmod(used_slots, _STRIPE_SLOTS)
    offsets = np.append(np.flatnonzero(run_start_mask(stripes)), len(used_slots))
    yield {
        "stripe": stripes[offsets[:-1]],
        "slots": to_binary_array(local_slots.astype(np.uint16), offsets),
        "counts": to_binary_array(counts[used_slots], offsets),
    }


def _add_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for group in iter_groups([batch], "stripe"):
            slots = flatten_bytes(group["slots"])[0].view(np.uint16)
            counts = flatten_bytes(group["counts"])[0].view(np.uint32)
            stripe = group["stripe"][0].as_py()
            totals[stripe] = totals.get(stripe, 0) + np.bincount(
                slots, counts, _STRIPE_SLOTS
            )
    for stripe, counts in totals.items():
        levels = _STEPS_PER_DOUBLING * np.log2(np.maximum(counts, 1)) + (counts > 0)
        yield {
            "stripe": [stripe],
            "levels": [levels.clip(max=255).astype(np.uint8).tobytes()],
        }


def _describe(
    batches: Iterable[pa.RecordBatch], frequencies: Broadcast, threshold: Fraction
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "content"):
        doc_indices, columns = compute_line_signatures(
            batch["content"], frequencies.value, threshold
        )
        yield columns | {name: batch[name].take(doc_indices) for name in KEY}


def _post(batches: Iterable[pa.RecordBatch], current: _JoinPass) -> Iterator[Columns]:
    """Pack postings by shard. Each pair is compared in the size tier of its smaller line."""
    for batch in slice_batches(batches, "prefix"):
        sizes = batch["size"].to_numpy()
        min_tier = size_tier(min_match_size(sizes, current.threshold))
        max_tier = size_tier(sizes)
        for tier in range(NUM_TIERS):
            lines = batch.filter((min_tier <= tier) & (tier <= max_tier))
            if not len(lines):
                continue
            shards, postings = _postings_by_shard(lines, tier, current)
            offsets = np.append(np.flatnonzero(run_start_mask(shards)), len(shards))
            packed = {
                name: to_binary_array(column, offsets)
                for name, column in postings._asdict().items()
            }
            yield packed | {
                "shard": shards[offsets[:-1]],
                "tier": np.full(len(offsets) - 1, tier),
            }


def _postings_by_shard(
    lines: pa.RecordBatch, tier: int, current: _JoinPass
) -> tuple[np.ndarray, Postings]:
    prefixes, prefix_offsets = flatten_bytes(lines["prefix"])
    keys = prefixes.view(np.uint32)
    prefix_sizes = np.diff(prefix_offsets) // 4
    line_idx = segment_ids(prefix_sizes)
    positions = concat_ranges(0, prefix_sizes).astype(np.int32)
    line_columns = dict(
        zip(
            ("size", *_LINE_KEY, "asks"),
            to_numpy_columns(lines, "size", *_LINE_KEY, "asks"),
        )
    )
    line_hashes = mix64(
        (line_columns["id"] + line_columns["variant"] + line_columns["line"]).view(
            np.uint64
        )
    ).view(np.int64)

    if current.wanted is None:
        key_idx, salt = np.arange(len(keys)), line_hashes[line_idx] % current.salts(
            keys
        )
    else:
        key_idx = np.flatnonzero(current.wanted.value[keys % len(current.wanted.value)])
        salt_counts = current.salts(keys[key_idx])
        fanout = np.where(
            line_columns["asks"][line_idx[key_idx]],
            np.minimum(salt_counts, current.shards),
            1,
        )
        salt = concat_ranges(
            np.where(
                line_columns["asks"][line_idx[key_idx]],
                0,
                line_hashes[line_idx[key_idx]] % salt_counts,
            ),
            fanout,
        )
        key_idx = np.repeat(key_idx, fanout)
    shards = (keys[key_idx] + salt) % current.shards
    shards, key_idx = np.divmod(np.sort(shards << 32 | key_idx), 1 << 32)

    bitmaps, bitmap_offsets = flatten_bytes(lines["bitmap"])
    word_offsets = bitmap_offsets // 8
    line_columns["bitmap"] = fold_bitmaps(
        bitmaps.view(np.uint64), word_offsets[:-1], np.diff(word_offsets), tier
    )
    posting_columns = {
        name: column[line_idx[key_idx]] for name, column in line_columns.items()
    }
    return shards, Postings(keys[key_idx], positions[key_idx], **posting_columns)


def _search(batches: Iterable[pa.RecordBatch], current: _JoinPass) -> Iterator[Columns]:
    for group in iter_groups(batches, "shard", "tier"):
        column_types = POSTING_TYPES._asdict().items()
        postings = Postings(
            *(flatten_bytes(group[name])[0].view(dtype) for name, dtype in column_types)
        )
        postings = postings._replace(
            bitmap=postings.bitmap.reshape(len(postings.key), -1)
        )
        later, earlier, unfinished = find_earlier_candidates(
            postings, current.threshold, current.reach, current.picks
        )
        if current.wanted is None:
            unfinished = np.append(
                unfinished, np.flatnonzero(current.salts(postings.key) > 1)
            )
        candidates = {}
        for name, earlier_name in zip(_LINE_KEY, _EARLIER_LINE_KEY):
            column = getattr(postings, name)
            candidates[name] = np.append(column[later], column[unfinished])
            candidates[earlier_name] = np.append(
                column[earlier], np.full(len(unfinished), _UNFINISHED)
            )
        yield candidates


def _confirm(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[Columns]:
    def is_similar(left: bytes, right: bytes) -> bool:
        left_tokens = set(left.lower().split())
        right_tokens = set(right.lower().split())
        intersection_size = len(left_tokens & right_tokens)
        union_size = len(left_tokens) + len(right_tokens) - intersection_size
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    for batch in slice_batches(batches, "words"):
        match_mask = map(
            is_similar, batch["words"].to_pylist(), batch["other"].to_pylist()
        )
        similar_pairs = batch.filter(list(match_mask))
        yield {name: similar_pairs[name] for name in _LINE_KEY}


def _rewrite_documents(documents: pa.StructArray) -> Columns:
    line_counts = []
    removed_lines = []
    deduplicated_texts = []
    for text, retained_indices in zip(
        *(field.to_pylist() for field in documents.flatten())
    ):
        lines, retained_indices = (text or b"").split(b"\n"), set(
            retained_indices or ()
        )
        removed_indices = {
            i
            for i, line in enumerate(lines)
            if i not in retained_indices and line.strip()
        }
        remaining_lines = (
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        line_counts.append(len(retained_indices) + len(removed_indices))
        removed_lines.append(sorted(removed_indices))
        deduplicated_texts.append(
            b"\n".join(remaining_lines) if removed_indices else text
        )
    return {
        "n_lines": line_counts,
        "removed_lines": removed_lines,
        "kept_text": pa.array(deduplicated_texts, pa.binary()).view(pa.string()),
    }
