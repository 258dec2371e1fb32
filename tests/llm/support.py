"""Small synthetic test corpora and reference implementations of the operators."""

import random
import string
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.support import get_dataset_path, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def words(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(words(rng, num_words, alphabet))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace up to `num_edits` randomly chosen words with random words."""
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), min(num_edits, len(tokens))):
        tokens[i] = generate_text(rng, 1)
    return " ".join(tokens)


def jaccard_components(
    sets: Sequence[set[Hashable]], threshold_pct: int = 80
) -> list[int]:
    """Label each set with the lowest index in its connected component, using all-pairs Jaccard similarity."""
    labels = list(range(len(sets)))
    for i, left in enumerate(sets):
        for j, right in enumerate(sets[:i]):
            if (
                labels[i] != labels[j]
                and left
                and 100 * len(left & right) >= threshold_pct * len(left | right)
            ):
                new_label, old_label = sorted((labels[i], labels[j]))
                labels = [
                    new_label if label == old_label else label for label in labels
                ]
    return labels


def assert_query_matches_sql(
    spark: SparkSession, query, reference_sql: str, data_dir: str | None = None
) -> None:
    data_dir = data_dir or get_dataset_path("sf0.001")
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        expected = spark.createDataFrame(connection.sql(reference_sql).to_arrow_table())
    result = query(spark, data_dir)
    assert result.dtypes == expected.dtypes
    assert collect_sorted_rows(result) == collect_sorted_rows(expected) != []
