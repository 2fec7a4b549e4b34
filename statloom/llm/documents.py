"""Shared helpers for document operators: the word pattern, row keys and training samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.sources.scratch import materialize_parquet

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

KEY_TYPE = "STRUCT<doc_id: BIGINT, content: BIGINT>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key(docs: DataFrame, *extra_cols: str) -> Column:
    """Build a join key struct of ``doc_id`` and a ``content`` hash of the text and ``extra_cols``.

    Results are computed on narrow tables and joined back on this key. Unlike the id alone, it is
    null-safe and distinguishes different texts that share an id.
    """
    content_hash = F.xxhash64(*(docs[name] for name in ("text", *extra_cols)))
    return F.struct(
        docs["doc_id"].cast("bigint").alias("doc_id"), content_hash.alias("content")
    )


def exclude_row_keys(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose :func:`row_key` is not a ``key`` in ``rejected``.

    The keys are materialised first so that Spark knows their size and can broadcast a small key
    set instead of shuffling the text.
    """
    keys = materialize_parquet(rejected.select("key").distinct())
    return docs.join(keys, row_key(docs) == keys["key"], "left_anti")


def seeded_fraction(seed: int, *cols: Column | str) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / float(2**53)


def balanced_sample(
    examples: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Return a class-balanced sample of at most ``max_rows`` distinct labelled rows.

    Unused quota from rare labels is redistributed, so a table within the limit is not downsampled.
    The sample is independent of partitioning and row order.
    """
    labelled = examples.dropna(subset=[label_col])
    label_counts = sorted(
        (n, label) for label, n in labelled.groupBy(label_col).count().collect()
    )
    remaining, rates = max_rows, []
    for index, (n, label) in enumerate(label_counts):
        quota = min(n, remaining / (len(label_counts) - index))
        remaining -= quota
        rates += [F.lit(label), F.lit(quota / n)]
    if not rates:
        return labelled
    draw = seeded_fraction(seed, *examples.columns)
    rate = F.create_map(*rates)[F.col(label_col)]
    return (
        labelled.filter(draw < rate)
        .distinct()
        .orderBy(rate < 1, draw / rate)
        .limit(max_rows)
    )
