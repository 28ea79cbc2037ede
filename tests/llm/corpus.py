"""Helpers for building small test corpora. All text is synthetic."""

import random
from functools import cache

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from playmart.llm.tokens import resolve_tokenizer_path
from playmart.operators.rows import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key node root label group draw block bucket count number origin start length ids weight "
    "epoch score spans component fingerprint vector shard n_words tokens lang_pred"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a reproducible string of random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: nulls, blanks, very long text, duplicate rows and ids, unusual characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (5, generate_text(5, 70_000)),
        (6, generate_text(6, 60)),
        (6, generate_text(6, 60)),
        (7, generate_text(7, 60)),
        (7, generate_text(8, 45)),
        (None, generate_text(9, 60)),
        (None, None),
        (-8, "Ünï çödé \xa0 \u2003字 😀  a\x00b <|endoftext|>  it's\n\n\nend "),
        (2**62, generate_text(6, 60)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to test name collisions."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, f"doc_id long, text string{extra_schema}")
    )


def embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition embeddings DataFrame with extra columns to test name collisions."""
    rows = [(i, v.tolist() if isinstance(v, np.ndarray) else v) for i, v in rows]
    return with_conflicting_columns(
        create_literal_df(spark, rows, "vec_id long, embedding array<float>")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition the DataFrame and add ``CONFLICTING_COLUMNS`` with a placeholder value."""
    return df.repartition(3).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def read_table_rows(source: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a source table as a list of tuples."""
    arrow_table = pq.read_table(f"{source}/{table}.parquet", columns=list(columns))
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def plain_ids(text: str | None) -> list[int]:
    """Encode text directly with the tokenizer and append the end-of-text token id."""
    return _tokenizer().encode(text or "", add_special_tokens=False).ids + [0]


def find_connected_components(adjacency: np.ndarray) -> list[set[int]]:
    """Return the connected component of each node in an adjacency matrix, as a set of indices."""
    components = [None] * len(adjacency)
    for start in range(len(adjacency)):
        component = set()
        stack = [start] * (components[start] is None)
        while stack:
            if (node := stack.pop()) not in component:
                component.add(node)
                components[node] = component
                stack += np.flatnonzero(adjacency[node]).tolist()
    return components


def get_min_id(ids: list[int | None], indices: set[int]) -> int | None:
    """Return the smallest non-null id at the given indices, or None if there is none."""
    return min((ids[i] for i in indices if ids[i] is not None), default=None)


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(None))
