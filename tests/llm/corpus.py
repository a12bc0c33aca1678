"""Synthetic corpora and shared helpers for the LLM tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df_from_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "ÉCOLE école   naïve  漢字かな 🙂🙂 \x00 end\n\n\n",
    "it's  <|endoftext|> they'll\r\n  12,345.6 'quoted'   ",
    "x" * 3000,
]

# Column names that the operators use internally or add to their output.
COLLIDING_COLUMNS = (
    "document dropped text_hash lines staying found d p piece group bucket words hashes i b h "
    "matches licence score n_lines component_id kept original sequence_id offset space vector"
).split()


def words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(words(seed, n_words, alphabet))


def replace_random_words(text: str, seed: int, count: int) -> str:
    """Replace `count` randomly chosen words in the text with newly generated ones."""
    tokens = text.split(" ")
    for index, word in zip(
        Random(seed).sample(range(len(tokens)), count), words(~seed, count)
    ):
        tokens[index] = f"{word}{seed}"
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df_from_tuples(spark, "doc_id long, text string", rows)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a null column and columns whose names could cause collisions or quoting errors."""
    extra_columns = {name: lit(name) for name in [*COLLIDING_COLUMNS, "odd.name"]}
    return df.withColumns({**extra_columns, "nothing": lit(None).cast("string")})


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the minimum node ID in its connected component."""
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
