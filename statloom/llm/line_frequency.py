"""Remove boilerplate lines repeated across a host's documents, using only built-in functions.

Menus, footers and notices are detected by frequency rather than by rules. Counts are computed on
line hashes, partially aggregated in each task, and joined back to the lines with joins that Spark
can split, so a hot host or line does not skew a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.expressions import let
from statloom.llm.documents import text_or_empty
from statloom.llm.text_statistics import text_statistics
from statloom.operators.joins import join_lookup
from statloom.operators.layout import with_column_computed_once
from statloom.sources.scratch import materialize_parquet


@dataclass(frozen=True)
class LineLimits:
    """Thresholds for removing frequent lines and flagging documents as depleted.

    A line is removed if it appears in more than ``max_documents`` of a host's documents, or in more
    than ``max_share`` of them and at least ``min_documents``. A document is depleted if its
    remaining lines have fewer than ``min_chars_left`` characters, or less than ``min_share_left``
    of the original characters.

    Exact duplicates on a host count as one document; otherwise a heavily duplicated article would
    lose all its lines in every copy. With ``count_copies``, each ID is counted separately.
    """

    max_documents: int = 10
    max_share: float = 0.05
    min_documents: int = 3
    min_chars_left: int = 20
    min_share_left: float = 0.3
    count_copies: bool = False


def normalise_text(text: Column) -> Column:
    """Lowercase text, replace each number with ``0``, and keep only alphanumerics and newlines."""
    numbers_masked = F.regexp_replace(F.lower(text), "[0-9]+", "0")
    return F.regexp_replace(numbers_masked, r"[^\p{L}\p{M}\p{N}\n]+", "")


def remove_frequent_lines(
    docs: DataFrame, host: str = "source", limits: LineLimits = LineLimits()
) -> DataFrame:
    """Remove lines that are frequent on each document's host, and flag depleted documents.

    Returns ``doc_id``, ``clean_text``, ``n_removed_lines``, ``removed_chars``, ``depleted``, and
    the ``statistics`` of the original text for each input row. Texts are shuffled only if the
    caller reads ``clean_text``.

    A line counts once per document, and duplicate rows count as one document. Lines without a
    letter or digit are always kept. Rows with a null host are grouped as one host. Null and empty
    texts are flagged as depleted. Long texts are not truncated, other columns are ignored, and
    empty input returns no rows.
    """
    keyed = docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64(docs[host]), text_or_empty()
    )
    hash_cols = [
        F.xxhash64("host", "text").alias("content"),
        F.crc32("text").alias("checksum"),
    ]
    key = (
        F.struct(*hash_cols, "doc_id") if limits.count_copies else F.struct(*hash_cols)
    )
    keyed = keyed.toDF("doc_id", "host", "text").withColumn("key", key)
    with_stats = with_column_computed_once(
        keyed, "statistics", text_statistics(F.col("text"))
    )
    with_stats = with_stats.withColumn(
        "chars", F.length(F.replace("text", F.lit("\n")))
    )
    with_removals = join_lookup(
        with_stats, _find_lines_to_remove(keyed, limits), ["key"]
    )

    removed_indices = F.coalesce("line_numbers", F.array().cast("array<int>"))
    removed_chars = F.zeroifnull("removed_chars")
    chars_left = F.col("chars") - removed_chars
    is_depleted = (chars_left < limits.min_chars_left) | (
        chars_left < limits.min_share_left * F.col("chars")
    )

    def join_remaining_lines(lines: Column) -> Column:
        indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(F.transform(indices, lambda index: lines[index]), "\n")

    return with_removals.select(
        "doc_id",
        let(F.split("text", "\n"), join_remaining_lines).alias("clean_text"),
        F.size(removed_indices).cast("bigint").alias("n_removed_lines"),
        removed_chars.alias("removed_chars"),
        is_depleted.alias("depleted"),
        "statistics",
    )


def _find_lines_to_remove(keyed: DataFrame, limits: LineLimits) -> DataFrame:
    """Return ``line_numbers`` and ``removed_chars`` for each ``key`` with lines to remove."""
    hashes = F.transform(
        F.split(normalise_text(F.col("text")), "\n"),
        lambda line: F.when(line != "", F.xxhash64(line)),
    )
    lengths = F.transform(F.split("text", "\n"), lambda line: F.length(line))
    hashed_docs = keyed.select(
        "key", "host", hashes.alias("line"), lengths.alias("chars")
    )
    hashed_docs = materialize_parquet(hashed_docs.distinct())
    lines = hashed_docs.select(
        "key", "host", F.posexplode(F.arrays_zip("line", "chars"))
    )
    lines = lines.select("key", "host", "pos", "col.*").dropna(subset=["line"])

    counts = hashed_docs.select(
        "host", F.explode(F.array_distinct("line")).alias("line")
    ).dropna()
    counts = counts.groupBy("host", "line").agg(F.count("*").alias("n"))
    counts = counts.filter(
        F.col("n") >= min(limits.min_documents, limits.max_documents + 1)
    )
    host_sizes = hashed_docs.groupBy("host").agg(F.count("*").alias("host_size"))
    max_count = F.least(
        F.lit(limits.max_documents), limits.max_share * F.col("host_size")
    )
    frequent_lines = join_lookup(counts, host_sizes, ["host"], "inner").filter(
        F.col("n") > max_count
    )
    frequent_lines = materialize_parquet(frequent_lines.select("host", "line"))

    return (
        join_lookup(lines, frequent_lines, ["line", "host"], "left_semi")
        .groupBy("key")
        .agg(
            F.collect_list("pos").alias("line_numbers"),
            F.sum("chars").alias("removed_chars"),
        )
    )
