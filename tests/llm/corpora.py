"""Small synthetic corpora and reference implementations for testing the operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.operators.frames import create_report_df

_SYLLABLES = "ba ce di fo gu ha ké li mo nü pa re si to vu ña".split()
_SHORT_WORDS = "the of and to a in is it".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "a\u00a0b\u2003 c \u0085\n\n d",
    "\ufeff\U0001f600 İSTANBUL ΟΔΟΣ e\u0301 \u0301x 中文 句子",
    "it's  they'll\t'quoted' x!'s <|endoftext|> 12,345.6\x00end  ",
    "x" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row doc size count key host votes signals quality spans destination block piece".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_SHORT_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply ``n_edits`` random word substitutions, deletions or insertions to the text."""
    rng = random.Random(seed)
    words = split_into_words(text)
    for pos in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        n_removed, n_added = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[pos : pos + n_removed] = [f"new{rng.randrange(10**6)}"] * n_added
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (``doc_id``, ``text``) DataFrame with extra null columns to test name collisions."""
    return with_conflicting_columns(
        create_report_df(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(None).cast("string") for name in CONFLICTING_COLUMNS}
    )


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return the edge-case texts, a duplicate row, two texts sharing an id and two null-id rows."""
    duplicate_row = (first_id + 50, generate_prose(901, 40))
    shared_id = first_id + 51
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *(duplicate_row, duplicate_row),
        *((shared_id, generate_prose(902, 40)), (shared_id, generate_prose(903, 40))),
        *((None, generate_prose(904, 40)), (None, generate_prose(902, 40))),
    ]
