"""BPE encoding and decoding using a memory-mapped lexicon of the corpus's frequent words.

Spark counts words across the corpus. The most frequent are encoded once and compiled with their
token IDs into a minimal acyclic transducer. Tasks memory-map that file, look up each word and apply
BPE merges only on a miss, so the lexicon affects performance but never the output.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import to_list_array, flatten_bytes
from starmart.llm.bpe_merges import Merges
from starmart.llm.bpe_splitter import NORMALIZERS, PRE_TOKENIZERS, Splitter
from starmart.llm.corpus import text_of
from starmart.llm.storage import MappedArrays, workspace
from starmart.llm.tasks import (
    Columns,
    with_computed_columns,
    map_batches,
    slice_batches,
)
from starmart.llm.transducer import Transducer

# Longer words bypass the lexicon. Together with the word limit, this bounds the lexicon's size.
_LEXICON_WORD_BYTES = 48
_LEVELS_PER_DOUBLING = 4

# Each distinct word is encoded once per slice, so larger slices reduce repeated work.
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer backed by a vocabulary and its compiled lexicon.

    Methods add columns, replacing any with the same name. Each row is processed independently and
    in full: duplicates get the same result, empty input gives empty output, and null is read as empty.
    """

    file: MappedArrays

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        tokenizer_file: str,
        *,
        lexicon_words: int = 65_536,
        text_column: str = "text",
    ) -> Tokenizer:
        """Compile the ``lexicon_words`` most frequent words in ``docs``; break ties by byte order.

        ``tokenizer_file`` must define a lowercasing word-level BPE in the JSON format of the
        tokenizers library. Any other pipeline raises ValueError.
        """
        definition = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _validate_definition(definition)
        special_ids = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        splitter = Splitter.of(list(special_ids))
        merges = Merges.of(definition["model"])

        texts_df = docs.select(text_of(text_column).alias("text"))
        words = _get_frequent_words(texts_df, splitter, lexicon_words)
        entries = dict(zip(words.to_pylist(), merges.apply(words).to_pylist()))
        entries |= {
            word: [id_]
            for word, id_ in zip(splitter.special_words, special_ids.values())
        }

        by_id = {
            id_: token
            for token, id_ in (definition["model"]["vocab"] | special_ids).items()
        }
        tokens = pa.array([by_id.get(id_) for id_ in range(max(by_id) + 1)])
        arrays = (
            splitter._asdict()
            | merges._asdict()
            | Transducer.of(entries.items())._asdict()
        )
        return cls(MappedArrays.publish(docs.sparkSession, arrays | {"tokens": tokens}))

    def encode(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``token_ids``. Special tokens in the text get their own IDs; none are inserted."""

        def compute(texts: pa.Array) -> Columns:
            return {"token_ids": self._encode(texts)}

        return with_computed_columns(
            docs, text_of(text_column), compute, "token_ids array<int>", _SLICE_BYTES
        )

    def decode(self, df: DataFrame, ids_column: str = "token_ids") -> DataFrame:
        """Add ``decoded``, the vocabulary strings for the token IDs joined with spaces.

        Special tokens are kept. Null and out-of-vocabulary IDs are skipped.
        """
        ids = F.col(ids_column).cast("array<bigint>")
        return with_computed_columns(
            df, ids, lambda ids: {"decoded": self._decode(ids)}, "decoded string"
        )

    def round_trip(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Encode and decode in one pass; add ``token_ids``, ``n_tokens`` and two checksums.

        ``ids_sha256`` hashes the IDs as little-endian unsigned 32-bit integers, and
        ``decoded_sha256`` hashes the decoded text as UTF-8.
        """

        def compute(texts: pa.Array) -> Columns:
            ids = self._encode(texts)
            offsets = ids.offsets.to_numpy()
            return {
                "token_ids": ids,
                "n_tokens": np.diff(offsets),
                "ids_sha256": _checksums(ids.values.to_numpy().astype("<u4"), offsets),
                "decoded_sha256": _checksums(*flatten_bytes(self._decode(ids))),
            }

        schema = "token_ids array<int>, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
        return with_computed_columns(
            docs, text_of(text_column), compute, schema, _SLICE_BYTES
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        arrays = self.file.open()
        splitter, lexicon, merges = (
            component_cls(*(arrays[name] for name in component_cls._fields))
            for component_cls in (Splitter, Transducer, Merges)
        )
        words, text_offsets = splitter.split(texts)
        words = words.dictionary_encode()
        cached_ids = lexicon.translate(words.dictionary)
        misses = np.flatnonzero(cached_ids.value_lengths().to_numpy() == 0)
        encodings = pa.concat_arrays(
            [cached_ids, merges.apply(words.dictionary.take(misses))]
        )
        encoding_indices = np.arange(len(cached_ids))
        encoding_indices[misses] = np.arange(len(cached_ids), len(encodings))
        ids = encodings.take(encoding_indices[words.indices.to_numpy()])
        return to_list_array(ids.values, ids.offsets.to_numpy()[text_offsets])

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        vocab = self.file.open()["tokens"]
        flat_ids = ids.flatten()
        in_range = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(vocab)))
        tokens = vocab.take(pc.if_else(in_range, flat_ids, None))
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
        skipped = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        token_lists = to_list_array(
            tokens.drop_null(), offsets - np.searchsorted(skipped, offsets)
        )
        return pc.binary_join(token_lists, " ")


def _validate_definition(definition: Mapping) -> None:
    model = definition["model"]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in token_options
        )
        or (definition["normalizer"] or {}).get("normalizers") != NORMALIZERS
        or (definition["pre_tokenizer"] or {}).get("pretokenizers") != PRE_TOKENIZERS
        or definition["decoder"]
    ):
        raise ValueError(
            "Only lower-casing word-level BPE without a decoder is supported"
        )


def _get_frequent_words(
    texts_df: DataFrame, splitter: Splitter, top_k: int
) -> pa.Array:
    """Return the ``top_k`` words, pruning by frequency histogram to keep the final task small."""
    counts_df = map_batches(
        texts_df, _count_words, "word binary, uses bigint", splitter
    )
    with workspace(texts_df.sparkSession) as scratch:
        totals_df = scratch.materialize(
            counts_df.groupBy("word").agg(F.sum("uses").alias("uses"))
        )
        bucket = F.floor(_LEVELS_PER_DOUBLING * F.log2("uses"))
        histogram = sorted(totals_df.groupBy(bucket).count().collect(), reverse=True)
        cumulative = zip(
            histogram, accumulate(word_count for _, word_count in histogram)
        )
        min_bucket = next(
            (value for (value, _), total in cumulative if total >= top_k), 0
        )
        top_df = (
            totals_df.filter(bucket >= min_bucket)
            .orderBy(F.desc("uses"), "word")
            .limit(top_k)
        )
        return top_df.toArrow()["word"].combine_chunks()


def _count_words(
    batches: Iterable[pa.RecordBatch], splitter: Splitter
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text", 16 * _SLICE_BYTES):
        parts = [
            splitter.split(part["text"])[0].value_counts()
            for part in slice_batches([batch], "text")
        ]
        counts = pa.Table.from_struct_array(pa.chunked_array(parts))
        counts = counts.filter(
            pc.binary_length(pc.field("values")) <= _LEXICON_WORD_BYTES
        )
        totals = counts.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        for chunk in totals.to_batches():
            yield {"word": chunk["values"], "uses": chunk["counts_sum"]}


def _checksums(values: np.ndarray, offsets: np.ndarray) -> list[str]:
    return [
        hashlib.sha256(values[start:stop]).hexdigest()
        for start, stop in pairwise(offsets)
    ]
