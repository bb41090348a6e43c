"""Synthetic text generators and DataFrame helpers for the corpus operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from starmart.sources.tables import create_small_df

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa xe yo zé ün".split()

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "\x00",
    "É 😀 中文 x",
    "a" * 5000,
    "one two " * 700,
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words with a long-tailed frequency distribution."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    """Generate ``count`` random words grouped into sentences."""
    sentences = []
    while count:
        sentence_length = min(count, rng.randint(4, 14))
        sentences.append(" ".join(words(rng, sentence_length)).capitalize() + ".")
        count -= sentence_length
    return " ".join(sentences)


def junk(rng: random.Random, count: int) -> str:
    """Generate low-quality text: repeated words, all caps, symbol noise or a delimited list."""
    template = rng.choice(["{0} {0} {0} {0}", "{1}!!", "{0}$$$", "{0} |"])
    return " ".join(template.format(word, word.upper()) for word in words(rng, count))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def table(
    spark, rows: Iterable[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most three partitions."""
    return create_small_df(spark, list(rows), schema).coalesce(3)


def create_docs_df(spark, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, enumerate(texts))


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect rows sorted by the ID in the first column, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0] or 0))


def find_connected_components(
    count: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parents = list(range(count))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(count)]
