"""Builders for small test corpora. All words and texts, including the malformed ones, are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.batches import Ragged, flatten_binary
from tests.builders import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "_position _slice _whole bucket class clean_text component_id count digest edge kept key length marks "
    "n_removed n_shingles n_tokens n_words offset position rank row size spans start target token"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "one two three four",
    "one  two\nthree\tfour ",
    "É é \x1c\x00 \U0001f6b2 東京　駅 \x85 á",
    "é é \x1c\x00 \U0001f6b2 東京　駅 \x85 á",
    "x" * 3_000,
    "again " * 300,
]


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    syllables = "ka lo mi ne pu ré sa ti vo wü xa yo ze bra cli dru".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` words of text, with ten words per sentence and thirty per line."""
    separators = (
        ".\n" if n % 30 == 0 else ". " if n % 10 == 0 or n == n_words else " "
        for n in range(1, n_words + 1)
    )
    return "".join(map("".join, zip(generate_words(rng, n_words), separators))).rstrip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for position, word in zip(
        rng.sample(range(len(words)), n_edits), generate_words(rng, n_edits)
    ):
        words[position] = word
    return " ".join(words)


def generate_texts_with_duplicates(seed: int) -> list[str]:
    """Generate shuffled unique texts, exact and near duplicates, shared passages, repetitions, edge cases and a very long text."""
    rng = random.Random(seed)
    texts = [generate_prose(rng, rng.randint(3, 200)) for _ in range(40)]
    texts += [
        apply_random_edits(rng, text, rng.randint(0, 2))
        for text in rng.choices(texts, k=40)
    ]
    for passage in (generate_prose(rng, n_words) for n_words in (8, 19, 20, 21, 70)):
        texts += [
            f"{generate_prose(rng, rng.randint(0, 70))} {passage} {generate_prose(rng, n * 9)}"
            for n in range(8)
        ]
    phrase = generate_prose(rng, 7)
    long_text = generate_prose(rng, 40_000)
    texts += [
        f"{phrase} " * 30,
        f"{generate_prose(rng, 5)} {phrase} " + f"{phrase}\n" * 4,
        long_text,
        long_text[-9_000:],
    ]
    return rng.sample(texts + EDGE_CASE_TEXTS, len(texts) + len(EDGE_CASE_TEXTS))


def with_edge_case_ids(texts: list[str | None]) -> list[tuple[int | None, str | None]]:
    """Assign ids from -3, then append a duplicate row, ids with conflicting texts, the maximum bigint id and a null id."""
    rows = list(enumerate(texts, start=-3))
    return [
        *rows,
        rows[5],
        (rows[6][0], texts[7]),
        (rows[8][0], None),
        (2**63 - 1, texts[9]),
        (None, texts[10]),
    ]


def deduplicate_by_doc_id(rows: list[tuple]) -> dict[int, str]:
    return dict(
        sorted((doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None)
    )


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns that expose name collisions."""
    return with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def as_batch(texts: list[str]) -> Ragged:
    return flatten_binary(pa.array(texts, pa.binary()))
