"""Test the lexicon tokenizer against the reference ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import os
import random
import struct
import sys

import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from starmart.llm.bpe import Tokenizer
from starmart.llm.queries import default_tokenizer_file
from starmart.llm.transducer import Transducer
from tests.llm.texts import (
    ODD_TEXTS,
    collect_sorted_by_id,
    create_docs_df,
    prose,
    table,
)

EDGE_CASE_TEXTS = [
    "It's 'Tis we'RE ''s 're've'll'd'm'x '' '",
    "a<|endoftext|>b <|ENDOFTEXT|><|startoftext|><|endoftext|≯ '<|endoftext|>'s",
    "İstanbul ΟΔΟΣ ẞ ǅ é 가 Å ½ ٣٤ 2024 x²",
    "tab\there\x1c\x85 ​ 　end",
    "supercalifragilistic" * 40,
    "!" * 333 + " " + "ab" * 48 + " " + "ab" * 49,
]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(default_tokenizer_file())


def generate_unicode_text(rng: random.Random) -> str:
    code_points = (
        rng.randrange(rng.choice([0x80, 0x3000, 0x20000, sys.maxunicode]))
        for _ in range(400)
    )
    return "".join(chr(cp) for cp in code_points if not 0xD800 <= cp < 0xE000)


@pytest.mark.parametrize("lexicon_words", [0, 300, 100_000])
def test_round_trip_matches_reference_for_any_lexicon_size(
    spark, library, lexicon_words
):
    rng = random.Random(lexicon_words)
    texts = [*ODD_TEXTS, *EDGE_CASE_TEXTS, prose(rng, 20_000), *[prose(rng, 50)] * 2]
    texts += [generate_unicode_text(rng) for _ in range(60)]
    texts += ["".join(rng.choices("'strevmld !1", k=80)) for _ in range(40)]
    docs_df = create_docs_df(spark, texts).withColumn("token_ids", F.lit("in the way"))
    tokenizer = Tokenizer.compile(
        docs_df, default_tokenizer_file(), lexicon_words=lexicon_words
    )

    for row, text in zip(
        collect_sorted_by_id(tokenizer.round_trip(docs_df)), texts, strict=True
    ):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (row.token_ids, row.n_tokens) == (ids, len(ids))
        assert (
            row.ids_sha256
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_tokenizer_compiled_on_empty_corpus_encodes_and_decodes(spark, library):
    tokenizer = Tokenizer.compile(create_docs_df(spark, []), default_tokenizer_file())
    assert tokenizer.encode(create_docs_df(spark, [])).collect() == []
    row = tokenizer.decode(
        tokenizer.encode(table(spark, [(None, "Hello world")]))
    ).first()
    assert (row.doc_id, row.decoded) == (None, "hello</w> world</w>")

    token_id_lists = [None, [], [3306, None, -1, 10**6, 49407]]
    tokens_df = table(
        spark, enumerate(token_id_lists), "doc_id bigint, token_ids array<int>"
    )
    decoded = [row.decoded for row in collect_sorted_by_id(tokenizer.decode(tokens_df))]
    assert decoded == ["", "", "hello</w> <|endoftext|>"]


def test_compile_rejects_byte_level_tokenizer(spark):
    byte_level_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word-level"):
        Tokenizer.compile(create_docs_df(spark, []), byte_level_path)


def test_transducer_shares_suffixes_and_accepts_only_lexicon_words():
    stems = {b"walk": 1, b"talk": 2, b"sulk": 3}
    suffixes = {b"": 7, b"ed": 8, b"ing": 9}
    entries = {
        stem + sfx: [stems[stem], suffixes[sfx]] for stem in stems for sfx in suffixes
    }
    transducer = Transducer.of(entries.items())

    # Expected states: 1 start, 5 within the stems, 3 within the suffixes, 1 after them, 1 final.
    assert transducer.start_state + 1 == 11
    words = [*entries, b"wal", b"walke", b"walkings", b"salk", b"x"]
    assert transducer.translate(pa.array(words)).to_pylist() == [
        entries.get(w, []) for w in words
    ]
