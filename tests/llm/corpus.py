"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from candlewick.sources.tables import small_table

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "block code context count doc fingerprint group hash ids kept key language line lines n n_hit "
    "n_removed n_words number place root row score span start tie word words _salt"
).split()

EDGE_CASE_DOCUMENTS: list[Document] = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n\x0b\x0c \n"),
    (-2, "Ünï çode  İ ΟΔΟΣ \U0001f600 nul\x00 \x1c\x85 end"),
    (None, "a text without any id at all"),
    (None, "another text that has no id"),
    (2**62, "one row that was delivered twice over"),
    (2**62, "one row that was delivered twice over"),
    (2**62, "and a different text under the same id"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to test name collisions."""
    df = small_table(spark, rows, "doc_id long, text string").repartition(3)
    return with_clashing_columns(
        df.withColumns({"lang": lit("en"), "source": lit("web")})
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in `CLASHING_NAMES`."""
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("theirs")))


def random_text(
    rng: random.Random, n_words: int, vocabulary: Sequence[str] = ()
) -> str:
    """Generate random words from `vocabulary`, or from random letters if it is empty."""
    if vocabulary:
        return " ".join(rng.choices(vocabulary, k=n_words))
    lengths = rng.choices(range(2, 9), k=n_words)
    return " ".join(
        "".join(rng.choices(ascii_lowercase + "éß", k=length)) for length in lengths
    )


def random_overlapping_documents(
    rng: random.Random, n_documents: int
) -> list[Document]:
    """Generate documents mixing random words, repeats and overlapping slices of shared passages."""
    passages = [random_text(rng, 90) for _ in range(3)] + [
        "la " * 90,
        "tick tock " * 40,
    ]

    def sample_fragment() -> str:
        passage = rng.choice(
            [*passages, random_text(rng, 60), random_text(rng, 150, "ab")]
        )
        start = rng.randrange(len(passage) // 2)
        return passage[start : start + rng.randrange(500)]

    doc_ids = rng.sample(range(10 * n_documents), n_documents)
    return [
        (i, rng.choice(" \n").join(sample_fragment() for _ in range(rng.randint(1, 4))))
        for i in doc_ids
    ]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def in_any_order(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as a sorted list of tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
