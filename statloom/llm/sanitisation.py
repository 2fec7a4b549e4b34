"""Redact personal data and the terms that could be used to infer it from the corpus.

Uses the measure from Sánchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization" (2016). A protected entity ``c`` has information content ``IC = -log p(c)``, of which
a term ``t`` discloses ``PMI = log(p(c, t) / (p(c) p(t)))``. Probabilities are relative document
frequencies, and ``p(c, t)`` counts co-occurrence anywhere in a document. A term whose *disclosure*
``PMI / IC`` reaches the threshold is generalised, or removed if its generalisation still discloses
too much.
"""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm import identifiers
from statloom.llm.batches import (
    as_strings,
    map_partitions,
    split_text_batches,
    text_udf,
)
from statloom.llm.documents import row_key, text_or_empty
from statloom.llm.identifiers import Mention, find_identifiers
from statloom.llm.words import iter_text_chunks
from statloom.operators.joins import join_lookup
from statloom.sources.scratch import materialize_parquet

KINDS = (*identifiers.KINDS, "protected", "generalised", "removed")

STEM_CHARS = 3

# Each task flushes its partial counts once it has this many distinct terms.
_TERMS_PER_FLUSH = 400_000

# Counts are broadcast for this many of the most frequent short terms. This only reduces shuffle
# volume: counts for all other terms are looked up with a join.
_COMMON_TERMS, _COMMON_TERM_CHARS = 100_000, 32

_TERM = re.compile(r"\w+")

_FINDINGS_SCHEMA = """struct<
    mentions: array<struct<kind: string, start: int, end: int>>,
    entities: array<struct<entity: string, near: array<string>>>,
    masked: string
>"""

_TERM_SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, general: string>>"
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for which entities are protected and how much a term may disclose about them.

    Every email address, IP address, card and phone number is an entity, as is each lowercase word
    in ``protected_terms``. An entity co-occurs with all terms in its text or, if ``context_terms``
    is set, with those within that many terms of a mention. A pair must co-occur in at least
    ``min_support`` distinct texts. The default is 1 because a surname that appears only with a
    phone number does disclose it; higher values preserve rare words that co-occur by chance.
    ``broader`` maps lowercase terms to their generalisations. Any other term is generalised to a
    short prefix followed by ``*``.
    """

    max_disclosure: float = 0.8
    context_terms: int | None = None
    min_support: int = 1
    protected_terms: frozenset[str] = frozenset()
    broader: Mapping[str, str] = field(default_factory=dict)

    def generalised(self, term: str) -> str:
        return self.broader.get(term) or f"{term[:-1][:STEM_CHARS]}*"


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each row's ``doc_id``, the ``spans`` to redact, and the redacted ``clean_text``.

    A span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``replacement``.
    Spans are sorted by kind in ``KINDS`` order, then by start. A revealing term is redacted
    throughout each document that contains its entity; documents without entities are unchanged.
    Null text is treated as empty. Duplicate rows all count towards the probabilities, but only
    once towards support.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    Texts without an entity are shuffled only if the caller reads ``clean_text``.
    """
    keyed = docs.select(row_key(docs).alias("key"), text_or_empty().alias("text"))
    extract_udf = text_udf(
        lambda texts: [_extract_entities(t, policy) for t in as_strings(texts)],
        _FINDINGS_SCHEMA,
    )
    findings = materialize_parquet(
        keyed.select("key", extract_udf("text").alias("found")).select("key", "found.*")
    )
    n_documents = findings.count()
    findings = findings.filter(F.size("mentions") > 0)

    frequencies = materialize_parquet(_term_frequencies(keyed, policy))
    revealing_terms = _find_revealing_terms(findings, frequencies, n_documents, policy)
    find_spans_udf = text_udf(
        lambda texts, terms: _find_term_spans_batch(texts, terms, policy),
        _TERM_SPANS_SCHEMA,
    )
    texts = findings.select("key", "key.content", "masked")
    term_spans = join_lookup(
        texts, materialize_parquet(revealing_terms), ["content"], "inner"
    )
    term_spans = term_spans.select("key", F.inline(find_spans_udf("masked", "terms")))

    mentions = findings.select("key", F.inline("mentions"))
    redactions = term_spans.unionByName(mentions, allowMissingColumns=True)
    placeholder = F.format_string("[%s]", F.upper("kind"))
    replacement = F.when(F.col("kind") == "generalised", F.col("general")).otherwise(
        placeholder
    )
    span = F.struct("kind", "start", "end", replacement.alias("replacement")).alias(
        "span"
    )
    sortable_span = F.struct(F.array_position(F.lit(list(KINDS)), F.col("kind")), span)
    spans = redactions.groupBy("key").agg(
        F.sort_array(F.collect_set(sortable_span))["span"].alias("spans")
    )

    with_spans = join_lookup(keyed, spans, ["key"]).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    clean_text = text_udf(_replace_spans_batch, "string")("text", "spans")
    return with_spans.select("key.doc_id", "spans", clean_text.alias("clean_text"))


def _find_revealing_terms(
    findings: DataFrame,
    frequencies: DataFrame,
    n_documents: int,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return, per ``content``, the ``terms`` that disclose too much about one of its entities.

    A term can co-occur with an entity in at most ``n_entity`` documents. Pairs whose term is too
    frequent to reach the threshold even then are pruned, which does not affect the result.
    """
    doc_entities = findings.select("key.content", F.inline("entities"))
    doc_entities = doc_entities.groupBy("content", "entity", "near").agg(
        F.count("*").alias("n_rows")
    )
    entity_counts = doc_entities.groupBy("entity").agg(
        F.sum("n_rows").alias("n_entity")
    )
    inverse_frequency = n_documents / F.col("n_entity")
    # Add 1 so that rounding errors do not exclude a term exactly at the threshold.
    max_count = (
        F.col("n_entity") * F.pow(inverse_frequency, 1 - policy.max_disclosure) + 1
    )
    doc_entities = materialize_parquet(
        join_lookup(doc_entities, entity_counts, ["entity"], "inner").withColumn(
            "ceiling", max_count
        )
    )

    max_counts = doc_entities.groupBy("content").agg(F.max("ceiling").alias("ceiling"))
    terms = materialize_parquet(
        _find_rare_terms(findings, max_counts, frequencies, policy)
    )
    pairs = join_lookup(terms, doc_entities, ["content"], "inner").filter(
        "n_term <= ceiling"
    )
    context_pairs = pairs.filter(
        F.col("near").isNull() | F.array_contains("near", F.col("term"))
    )
    cooccurrences = (
        context_pairs.groupBy("entity", "term", "n_entity", "n_term")
        .agg(F.sum("n_rows").alias("n_both"), F.count("*").alias("support"))
        .filter(F.col("support") >= policy.min_support)
    )

    information_content = F.log(inverse_frequency)
    pmi = information_content + F.log(F.col("n_both") / F.col("n_term"))
    is_revealing = (pmi > 0) & (pmi >= policy.max_disclosure * information_content)
    revealing_pairs = materialize_parquet(
        cooccurrences.filter(is_revealing).select("entity", "term")
    )
    matched_pairs = join_lookup(pairs, revealing_pairs, ["entity", "term"], "left_semi")
    return matched_pairs.groupBy("content").agg(F.collect_set("term").alias("terms"))


def _find_rare_terms(
    findings: DataFrame,
    max_counts: DataFrame,
    frequencies: DataFrame,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return ``(content, term)`` pairs whose count ``n_term`` is at most the text's ``ceiling``."""
    short_terms = frequencies.filter(F.length("term") <= _COMMON_TERM_CHARS)
    common_counts = dict(
        short_terms.orderBy(F.desc("n_term")).limit(_COMMON_TERMS).collect()
    )
    common_counts = findings.sparkSession.sparkContext.broadcast(common_counts)

    def find_candidate_terms(texts: pa.Array, max_counts: pa.Array) -> list[list[str]]:
        counts = common_counts.value
        return [
            [
                term
                for term in _terms_with_generalisations(text, policy)
                if counts.get(term, 0) <= max_count
            ]
            for text, max_count in zip(as_strings(texts), max_counts.to_pylist())
        ]

    texts = findings.select("key.content", "masked")
    texts = join_lookup(texts, max_counts, ["content"], "inner")
    term = F.explode(
        text_udf(find_candidate_terms, "array<string>")("masked", "ceiling")
    )
    terms = texts.select("content", "ceiling", term.alias("term")).distinct()
    with_counts = join_lookup(terms, frequencies, ["term"], "inner")
    return with_counts.filter("n_term <= ceiling").drop("ceiling")


def _term_frequencies(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Count the documents containing each term, directly or as another term's generalisation."""

    def count_partition_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = Counter()
        for batch in split_text_batches(batches):
            for text in as_strings(batch["text"]):
                counts.update(_terms_with_generalisations(text, policy))
            if len(counts) >= _TERMS_PER_FLUSH:
                yield {"term": list(counts), "n": list(counts.values())}
                counts.clear()
        yield {"term": list(counts), "n": list(counts.values())}

    partial_counts = map_partitions(
        docs.select("text"), count_partition_terms, "term STRING, n BIGINT"
    )
    return partial_counts.groupBy("term").agg(F.sum("n").alias("n_term"))


def _terms_with_generalisations(text: str, policy: DisclosurePolicy) -> set[str]:
    terms = _distinct_terms(text)
    return terms.union(map(policy.generalised, terms))


def _distinct_terms(text: str) -> set[str]:
    return {
        term.lower()
        for _, chunk in iter_text_chunks(text)
        for term in _TERM.findall(chunk)
    }


def _extract_entities(
    text: str, policy: DisclosurePolicy
) -> tuple[list, list, str | None]:
    """Return the mentions, the entities, and the masked text (``None`` if there are no mentions).

    Each entity is paired with its context terms, or with ``None`` if the whole text is its context.
    """
    mentions = find_identifiers(text)
    if policy.protected_terms and (
        mentions or policy.protected_terms & _distinct_terms(text)
    ):
        for match in _TERM.finditer(_mask_mentions(text, mentions)):
            if match[0].lower() in policy.protected_terms:
                mentions.append(Mention("protected", *match.span(), match[0].lower()))
    if not mentions:
        return [], [], None

    masked = _mask_mentions(text, mentions)
    radius = policy.context_terms
    entities = [f"{mention.kind}:{mention.value}" for mention in mentions]
    contexts = dict.fromkeys(entities)
    if radius is not None:
        terms = [(match.start(), match[0].lower()) for match in _TERM.finditer(masked)]
        terms_by_entity = {entity: set() for entity in entities}
        for entity, mention in zip(entities, mentions):
            index = bisect_left(terms, (mention.start,))
            for _, term in terms[max(0, index - radius) : index + radius]:
                terms_by_entity[entity].update([term, policy.generalised(term)])
        contexts = {
            entity: sorted(context) for entity, context in terms_by_entity.items()
        }
    return [mention[:3] for mention in mentions], list(contexts.items()), masked


def _mask_mentions(text: str, mentions: list[Mention]) -> str:
    return _replace_spans(text, [(start, end, None) for _, start, end, _ in mentions])


def _find_term_spans_batch(
    texts: pa.Array, terms: pa.Array, policy: DisclosurePolicy
) -> list[list[tuple]]:
    return [
        list(_find_term_spans(text, set(revealing_terms), policy))
        for text, revealing_terms in zip(as_strings(texts), terms.to_pylist())
    ]


def _find_term_spans(
    text: str, revealing_terms: set[str], policy: DisclosurePolicy
) -> Iterator[tuple]:
    """Yield spans of revealing terms, marked ``removed`` if the generalisation is also revealing."""
    for match in _TERM.finditer(text):
        if (term := match[0].lower()) in revealing_terms:
            generalisation = policy.generalised(term)
            yield (
                "removed" if generalisation in revealing_terms else "generalised"
            ), *match.span(), generalisation


def _replace_spans_batch(texts: pa.Array, spans: pa.Array) -> list[str]:
    return [
        _replace_spans(
            text,
            [(span["start"], span["end"], span["replacement"]) for span in text_spans],
        )
        for text, text_spans in zip(as_strings(texts), spans.to_pylist())
    ]


def _replace_spans(text: str, spans: list[tuple[int, int, str | None]]) -> str:
    """Replace each span, using spaces if it has no replacement. Nested spans are skipped."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(spans, key=lambda span: (span[0], -span[1])):
        if end > cursor:
            parts += [
                text[cursor:start],
                replacement or " " * (end - max(start, cursor)),
            ]
            cursor = end
    return "".join([*parts, text[cursor:]])
