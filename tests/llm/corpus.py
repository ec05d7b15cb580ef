"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from tillcast.session import create_small_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' output and temporary columns.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "ids",
    "shard",
    "secrets",
    "content",
    "node",
    "_result",
    "_row",
    "_candidate",
    "a.b",
)

SYLLABLES = {
    "en": "th he in er an ing tion wh ou ly".split(),
    "de": "sch ung keit ein ber zu pf tz ü ß".split(),
    "ru": "ст но ов ни ра ко ть ый щи".split(),
    "uk": "ні ти ів ся що її єм ґа".split(),
}


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(words)
    )


def replace_words(text: str, replacements: dict[int, str]) -> str:
    return " ".join(
        replacements.get(index, word) for index, word in enumerate(text.split())
    )


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a three-partition DataFrame from tuples."""
    names = [field.split()[0] for field in schema.split(", ")]
    return create_small_dataframe(
        spark, [dict(zip(names, row)) for row in rows], schema
    ).repartition(3)


def documents(
    spark: SparkSession, texts, ids=None, langs=None, sources=None
) -> DataFrame:
    count = len(texts)
    columns = (
        ids or range(count),
        texts,
        langs or ["en"] * count,
        sources or ["web"] * count,
    )
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [(*row, None if row[1] is None else len(row[1])) for row in zip(*columns)],
    )


# Covers null and empty values, a duplicate row, a duplicate ID, min/max bigint IDs and non-BMP characters.
EDGE_CASE_IDS = [1, 2, 3, 4, 4, 5, 5, None, None, -(2**63), 2**63 - 1]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    prose(1),
    prose(1),
    prose(2),
    prose(3),
    prose(4),
    None,
    "😀 𝒜\0 é",
    prose(5, 60_000),
]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create the edge-case documents, with extra columns to test name collisions."""
    nullable_values = [None if i % 3 == 0 else "en" for i in range(len(EDGE_CASE_IDS))]
    docs = documents(
        spark, EDGE_CASE_TEXTS, EDGE_CASE_IDS, nullable_values, nullable_values[::-1]
    )
    return docs.selectExpr(
        "*", *[f"'theirs' as `{name}`" for name in CONFLICTING_COLUMNS]
    )
