"""Synthetic texts and DataFrames for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = """key row id size digest seed group words lines line page host start end position queue
    epoch weight target taken kept n_words n_tokens shard section part score count a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two  three\u0085 four\x00five",
    "\n\nIt's  <|endoftext|>\n\n<|endoftext|> <|ENDOFTEXT|>, we'll see.  ",
    "ΟΔΟΣ. İstanbul é ́x 日本語のテキスト 🙂🙂 12,345.67",
    "#*$%&|<> ... !!! 42",
]


def make_random_text(n_words: int, seed: int) -> str:
    """Generate random text with stop words and no long repeated word sequences."""
    rng = random.Random(seed)

    def make_word(position: int) -> str:
        if position % 4 == 0:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(4, 8)))

    return " ".join(map(make_word, range(n_words)))


def make_near_duplicate(text: str, n_edits: int, seed: int) -> str:
    """Return a copy of `text` with `n_edits` randomly chosen words replaced."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with nulls, duplicate rows, a reused ID and a very long text."""
    return [
        *enumerate(EDGE_CASE_TEXTS, start=-3),
        *[(20, make_random_text(70, 1))] * 2,
        (20, make_random_text(70, 2)),
        (None, make_random_text(70, 3)),
        (None, None),
        (2**62, make_random_text(60_000, 4)),
    ]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add `COLLIDING_COLUMNS` to check that operators handle column name collisions."""
    return df.select("*", *(lit("extra").alias(name) for name in COLLIDING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with colliding columns. Rows may omit trailing fields."""
    schema = "doc_id bigint, text string, source string, lang string"
    return with_colliding_columns(make_df(spark, schema, rows))
