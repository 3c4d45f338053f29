"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "bands bucket class count digest epoch finish key kept n_words node position rank root row "
    "score size slice spans start target version weight"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, count: int, syllables: str = "ka lo mi ne ru sa ti vé"
) -> str:
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(count)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def generate_corpus_rows(seed: int, count: int = 120) -> Rows:
    """Generate unique, duplicate, near-duplicate, overlapping and edge-case texts with random IDs."""
    rng = random.Random(seed)
    boilerplate = generate_text(rng, 40)
    texts = [generate_text(rng, 150)]
    while len(texts) < count:
        source_text = rng.choice(texts)
        start = rng.randrange(len(source_text))
        excerpt = source_text[start : start + rng.choice([45, 55, 300, 360, 700])]
        texts.append(
            rng.choice(
                [
                    generate_text(rng, rng.randint(8, 200)),
                    source_text,
                    apply_random_edits(rng, source_text, rng.randint(1, 4)),
                    f"{generate_text(rng, rng.randint(8, 60))} {excerpt}\n{generate_text(rng, 9)}",
                    f"{generate_text(rng, rng.randint(1, 30))}\t{boilerplate} {excerpt}",
                ]
            )
        )
    texts += [
        "ha " * 70,
        "ha " * 300,
        "ha ho " * 90,
        "x" * 400,
        "x" * 60,
        "\0" * 90,
        "\0" * 70,
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \t\n",
        "One",
        "one",
        "É b",
        "é B",
        "a b\x1cc",
        "世界 " * 60,
    ]
    ids = rng.sample(range(-50, 5 * len(texts)), len(texts))
    rows = list(zip(ids, texts))
    duplicate_id_rows = [
        rows[1],
        rows[1],
        (rows[2][0], texts[0]),
        (rows[3][0], generate_text(rng, 80)),
    ]
    return [
        *rows,
        *duplicate_id_rows,
        (None, texts[0]),
        (None, None),
        (2**63 - 1, texts[0]),
    ]


def documents(spark: SparkSession, rows: Rows, **extra_columns: list) -> DataFrame:
    """Build a documents DataFrame with string ``extra_columns`` and columns to test name collisions."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    df = spark.createDataFrame(pa.table(columns))
    return df.withColumns({name: lit("other") for name in CLASHING_NAMES})


def in_any_order(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
