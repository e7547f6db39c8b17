"""Small test corpora. All texts are synthetic."""

import hashlib
import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans.bounded import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that collide with the operators' own columns or need quoting.
CONFLICTING_COLUMNS = (
    "shard",
    "task",
    "key",
    "row",
    "node",
    "draw",
    "block",
    "tokens",
    "weight",
    "EPOCH",
    "n_words",
    "kept",
    "score",
    "spans",
    "token_ids",
    "decoded",
    "redacted",
    "place",
    "part",
    "rank",
    "first",
    "a.b",
    "odd `name",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic sentences with enough variety that long word n-grams don't repeat by chance."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri po vé zü an or".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply ``n_edits`` random word substitutions, deletions or insertions to ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [f"x{rng.random()}"], [words[index], f"y{rng.random()}"]]
        )
    return " ".join(words)


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (ID, text) rows covering nulls, blanks, exact and partial duplicates, and periodic and very long texts."""
    shared_text = generate_text(1, 120)
    long_text = generate_text(2, 30_000)
    return [
        (5, shared_text),
        (-3, f"{generate_text(3, 40)} {shared_text[100:700]} {generate_text(4, 10)}"),
        (9, shared_text),
        (9, shared_text),
        (9, generate_text(5, 80)),
        (10, generate_text(5, 80).replace(" ", " \t")),
        (11, None),
        (12, ""),
        (13, " \n\t\x0b\x0c\r"),
        (14, "one"),
        (15, "a" * 400),
        (16, "a" * 90 + "b" + "a" * 60),
        (17, "ja nein " * 90),
        (18, "nein ja " * 70 + "doch"),
        (19, "日本語\u00a0テキスト 🙂\x00\x1c " * 60),
        (20, long_text),
        (2**62, apply_random_edits(long_text, 200, 0)),
        (None, generate_text(6, 90)),
        (None, shared_text),
        (21, generate_text(6, 90) + "\n\n" + generate_text(6, 90)),
    ]


def make_texts_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of IDs and texts, plus extra columns with conflicting names."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def read_texts(folder: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()
