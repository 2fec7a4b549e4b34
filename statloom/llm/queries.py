"""Queries that apply each operator to the full ``documents`` table in an input directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.chunk_dedup import remove_repeated_passages
from statloom.llm.decontamination import contamination_report
from statloom.llm.identifiers import KINDS
from statloom.llm.inputs import (
    held_out,
    read_benchmark,
    read_documents,
    read_training_labels,
)
from statloom.llm.language import identify_languages, train_language_model
from statloom.llm.line_frequency import remove_frequent_lines
from statloom.llm.mixing import cycling_weights, plan_mix
from statloom.llm.packing import pack_documents, write_packed
from statloom.llm.sanitisation import sanitise
from statloom.llm.simhash import near_duplicate_groups
from statloom.llm.tokenising import ByteBpe
from statloom.llm.toxicity import (
    DEFAULT_THRESHOLD,
    classify_toxicity,
    train_toxicity_model,
)
from statloom.sources.scratch import new_scratch_path

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token training sequences, write them, and read them back."""
    sequences = pack_documents(read_documents(spark, data_dir), ByteBpe.from_file())
    return write_packed(sequences, new_scratch_path(spark, "sequences"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it is kept after removing source boilerplate.

    ``base_failed`` flags documents whose original text is too short or too repetitive.
    """
    cleaned = remove_frequent_lines(read_documents(spark, data_dir))
    n_words = F.col("statistics.n_words")
    n_repeat_words = F.col("statistics.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    return cleaned.select(
        "doc_id",
        "statistics.*",
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("depleted")).alias("kept"),
        "n_removed_lines",
        "removed_chars",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report their positions."""
    return remove_repeated_passages(read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document identifier counts by kind, their span digest, and all spans to redact."""
    sanitised = sanitise(read_documents(spark, data_dir))
    return sanitised.select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind([kind])).cast("bigint").alias(f"n_{kind}")
            for kind in KINDS
        ),
        F.sha2(_listed(_filter_spans_by_kind(KINDS)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, verbatim or with different values."""
    return contamination_report(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    plan = plan_mix(read_documents(spark, data_dir), cycling_weights)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels.

    ``predicted`` uses a global threshold, and ``rejected`` uses a per-language threshold.
    """
    docs = read_documents(spark, data_dir)
    model = train_toxicity_model(docs, read_training_labels(spark, data_dir))
    return classify_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    hex_fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select(
        "doc_id", hex_fingerprint, "component_id", "group_size", "kept"
    )


def _filter_spans_by_kind(kinds: Sequence[str]) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")
