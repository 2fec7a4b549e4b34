"""All addresses, card numbers, phone numbers and diagnoses here are made up for the tests."""

import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm import sanitisation
from statloom.llm.identifiers import find_identifiers, passes_luhn
from statloom.llm.sanitisation import DisclosurePolicy, sanitise
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    get_edge_case_ids,
    prose,
)
from tests.support import rows

CARD_NUMBER = "4111111111111111"


def find_reference_matches(text: str) -> list[tuple]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    def is_card(match: str) -> bool:
        return 16 <= len(extract_digits(match)) <= 19 and passes_luhn(
            extract_digits(match)
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": ("[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    "a",
    "@",
    "@b.c",
    ".",
    "-",
    " ",
    "+1",
    "(",
    "0",
    "255",
    "256",
    "1.2",
    ".003",
    "😀",
    CARD_NUMBER,
]


@settings(deadline=None, max_examples=2000, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert [
        mention[:3] for mention in find_identifiers(text)
    ] == find_reference_matches(text)


def test_luhn():
    assert [n for n in range(10) if passes_luhn(f"7992739871{n}")] == [3]


@pytest.mark.parametrize("unit", ["a", "1", "a@", "1 ", "+1 (", "@a"])
def test_scans_repetitive_input_in_linear_time(unit):
    assert [m.kind for m in find_identifiers(unit * 300_000 + "; x@y.z")] == ["email"]


def test_quasi_identifiers_are_generalised_or_removed(spark):
    # "zyxwood" and "kalotor" co-occur with the email address, but the "kal" prefix is common.
    prefix = "the Zyxwood kalotor: Ann@example.org"
    sensitive_texts = [f"{prefix} {prose(n, 30, 'east')} zyxwood" for n in range(3)]
    background_texts = [f"the kalos {prose(n, 200, 'east')}" for n in range(10, 100)]
    duplicate_texts = [f"unique words beside {CARD_NUMBER}"] * 5
    docs = documents(
        spark, [*sensitive_texts, *duplicate_texts, "zyxwood alone", *background_texts]
    )
    actual = rows(sanitise(docs, DisclosurePolicy(context_terms=20, min_support=3)))

    _, spans, text = actual[0]
    assert text == f"the [REMOVED] kal*: [EMAIL] {prose(0, 30, 'east')} [REMOVED]"
    assert [span[:3] for span in spans[:3]] == [
        ("email", 21, 36),
        ("generalised", 12, 19),
        ("removed", 4, 11),
    ]
    assert [row[2] for row in actual[3:8]] == ["unique words beside [CARD]"] * 5
    assert [row[2] for row in actual[8:]] == ["zyxwood alone", *background_texts]


@pytest.mark.parametrize(
    "max_disclosure, shown", [(0.66, "medicine"), (0.67, "zorvex")]
)
def test_disclosure_threshold_is_fraction_of_information_content(
    spark, max_disclosure, shown
):
    # IC = log(32 / 4) and PMI = log(32 * 4 / (4 * 8)), so the disclosure ratio PMI / IC is 2/3.
    texts = [f"{n} has Glimpox, takes zorvex" for n in "abcd"] + [
        "has takes zorvex"
    ] * 4
    protected_terms = frozenset({"glimpox"})
    hypernyms = {"zorvex": "medicine"}
    policy = DisclosurePolicy(max_disclosure, 20, 3, protected_terms, hypernyms)
    sanitised_df = sanitise(
        documents(spark, texts + ["has takes medicine"] * 24), policy
    )
    assert rows(sanitised_df, "doc_id", "clean_text")[0] == (
        0,
        f"a has [PROTECTED], takes {shown}",
    )


def test_masks_name_that_only_occurs_with_phone_number(spark):
    texts = ["call Quenby on +1 555 010 9999", *["call quentin on Monday"] * 20]
    actual = rows(sanitise(documents(spark, texts)), "doc_id", "clean_text")
    assert [text for _, text in actual] == ["call que* on [PHONE]", *texts[1:]]


def test_masks_name_far_from_phone_number(spark):
    filler = "and so on " * 50
    texts = [f"Quenby {filler}+1 555 010 9999", *[f"quentin {filler}"] * 20]
    actual = rows(sanitise(documents(spark, texts)), "doc_id", "clean_text")
    assert [text for _, text in actual] == [f"que* {filler}[PHONE]", *texts[1:]]


def test_term_linked_within_context_window_is_masked_at_any_distance(spark):
    filler = "and so on " * 50
    phone = "+1 555 010 9999"
    texts = [
        f"Quenby {phone}",
        f"Quenby Zorvex {filler}{phone}",
        *[f"quentin {filler}"] * 100,
    ]
    sanitised_df = sanitise(documents(spark, texts), DisclosurePolicy(context_terms=10))
    clean_texts = [text for _, text in rows(sanitised_df, "doc_id", "clean_text")]
    assert clean_texts == ["que* [PHONE]", f"que* Zorvex {filler}[PHONE]", *texts[2:]]


@pytest.mark.parametrize("n_common", [1, 100_000])
def test_masked_terms_match_brute_force_scoring(spark, monkeypatch, n_common):
    monkeypatch.setattr(sanitisation, "_COMMON_TERMS", n_common)
    policy = DisclosurePolicy()
    seeds = [*range(120), 0, 0, 7]
    doc_words = [prose(n, 40).split() for n in seeds]
    doc_entities = [
        [f"a{n}@example.org", f"b{n % 4}@example.org"] if n < 30 else [] for n in seeds
    ]
    doc_terms = [{*words, *map(policy.generalised, words)} for words in doc_words]
    doc_freq = Counter(item for group in doc_terms + doc_entities for item in group)
    pair_freq = Counter(
        (e, t)
        for entities, terms in zip(doc_entities, doc_terms)
        for e in entities
        for t in terms
    )

    def discloses(entity: str, term: str) -> bool:
        information_content = math.log(len(seeds) / doc_freq[entity])
        pmi = information_content + math.log(pair_freq[entity, term] / doc_freq[term])
        return pmi >= policy.max_disclosure * information_content

    def sanitise_word(word: str, entities: list[str]) -> str:
        forms = word, policy.generalised(word)
        return next(
            (f for f in forms if not any(discloses(e, f) for e in entities)),
            "[REMOVED]",
        )

    docs = documents(
        spark,
        [
            " ".join(words + entities)
            for words, entities in zip(doc_words, doc_entities)
        ],
    )
    assert [
        text.split() for _, text in rows(sanitise(docs), "doc_id", "clean_text")
    ] == [
        [sanitise_word(word, entities) for word in words] + ["[EMAIL]"] * len(entities)
        for words, entities in zip(doc_words, doc_entities)
    ]


def test_masks_overlapping_identifiers_in_duplicate_rows_with_null_id(spark):
    sanitised_df = sanitise(
        documents(spark, [(None, "😀 at +1.22.33.244 or 10.0.0.1@example.org.")] * 2)
    )
    assert rows(sanitised_df, "clean_text") == [("😀 at [PHONE] or [EMAIL].",)] * 2


def test_handles_edge_case_rows(spark):
    actual = rows(sanitise(make_edge_case_documents(spark)))
    assert [row[:1] for row in actual] == get_edge_case_ids()
    assert sorted(row[1:] for row in actual) == sorted(
        ([], row[1] or "") for row in EDGE_CASE_ROWS
    )
    assert sanitise(documents(spark, [])).isEmpty()
