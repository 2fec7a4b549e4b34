"""Small test corpora. All texts, names and numbers are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

SYLLABLES = {
    "north": "ka lo ven tor ski ulm ry hak sjö bra".split(),
    "south": "mi ño que lla res bi zo gua ca dé".split(),
    "east": "ба ле ну ско ри жда ти мо вы пе".split(),
}

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
key row content score threshold rejected fingerprint root kept count size copies taken target no
name words rate host line chars statistics spans term window clean_text data digest found folder own
licence input_ids held_out toxic col pos n
""".split()


def prose(seed: int, n_words: int = 60, lang: str = "north") -> str:
    """Generate deterministic pseudo-random text that varies with the seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(words)


LONG_TEXT = prose(-1, 200_000)

# Covers nulls in every column, blank and very long texts, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "north", ""),
    (3, " \t\r\n\x0b\x0c", "north", "a"),
    (4, LONG_TEXT, "north", "a"),
    (5, "é" * 300_000, None, "b"),
    (6, prose(6), "north", None),
    (6, prose(6), "north", None),
    (7, prose(7, lang="south"), "south", "b"),
    (7, prose(70, lang="south"), "south", "b"),
    (None, prose(8), "north", "b"),
    (None, prose(9), "north", "b"),
    (-(2**62), "😀 \x00 <|endoftext|> İstanbul\u00a0ß", "north", "b"),
]


def documents(spark: SparkSession, records) -> DataFrame:
    """Create a document DataFrame from row tuples, or from texts with IDs assigned from 0."""
    rows = (
        record if isinstance(record, tuple) else (i, record)
        for i, record in enumerate(records)
    )
    return create_df(spark, DOCUMENT_SCHEMA, rows)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return documents(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def get_edge_case_ids() -> list[tuple]:
    return sorted(
        (row[:1] for row in EDGE_CASE_ROWS),
        key=lambda row: (row[0] is not None, row[0] or 0),
    )
