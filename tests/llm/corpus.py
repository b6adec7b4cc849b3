"""Builders for small test corpora. All words, texts, hosts and turns are synthetic."""

import random
import re
import string
from collections.abc import Hashable, Iterable
from itertools import product

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import df_from_tuples

_SYLLABLES = ["ba", "de", "ki", "lo", "mu", "na", "pe", "ri", "so", "tu", "vé", "zo"]
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = "key _key Node start block draw draws copies rate row_count tokens item length page judged copy"


def words(rng: random.Random, num_words: int) -> list[str]:
    return rng.choices(VOCABULARY, k=num_words)


def random_prose(rng: random.Random, num_words: int) -> str:
    """Generate `num_words` random words, grouped into sentences of up to twelve."""
    sampled_words = words(rng, num_words)
    return " ".join(
        " ".join(sampled_words[i : i + 12]).capitalize() + "."
        for i in range(0, num_words, 12)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return df_from_tuples(spark, rows, doc_id="bigint", text="string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    names = [*_INTERNAL_COLUMN_NAMES.split(), "odd.name", *extra_names]
    return df.select("*", *[lit("extra").alias(name) for name in names])


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return pa.table(connection.sql(statement))
