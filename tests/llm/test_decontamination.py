"""The benchmark questions and the people in them are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.llm import bloom
from statloom.llm.decontamination import contamination_report, drop_contaminated
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    make_edge_case_documents,
    get_edge_case_ids,
    prose,
)
from tests.support import create_df, rows

QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} to the old mill while {b} walks {y} {unit} along the river. "
    "How much farther does {c} walk than {d} on that day?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    a="Tom", b="Sara", c="Tom", d="Sara", x=12, y=7, unit="miles"
)
SHORT_QUESTION = "why is the straße so green?"


def benchmark(spark, texts):
    return create_df(spark, "item_id BIGINT, text STRING", enumerate(texts))


def test_detects_reparameterised_questions_with_consistent_values(spark):
    def make_question(a: str, b: str, c: str, d: str) -> str:
        return QUESTION_TEMPLATE.format(
            a=a, b=b, c=c, d=d, x="1,250.5", y="twenty-one", unit="km"
        )

    cases = {
        ORIGINAL_QUESTION: ([0], False),
        ORIGINAL_QUESTION.upper().replace(" ", "!!\n"): ([0], False),
        ORIGINAL_QUESTION.lower(): ([0], False),
        ORIGINAL_QUESTION[:80]: ([0], False),
        ORIGINAL_QUESTION.replace("river", "wide river"): ([0], False),
        make_question("Mary Ann", "Émile", "Mary Ann", "Émile"): ([0], True),
        make_question("Lee Chan", "Chan Lee", "Lee Chan", "Chan Lee"): ([0], True),
        make_question("Mia", "Leo", "Leo", "Ben"): ([], False),
        make_question("Mia", "Mia", "Mia", "Mia"): ([], False),
        ORIGINAL_QUESTION[:45]: ([], False),
        f"{SHORT_QUESTION.upper()} {ORIGINAL_QUESTION}": ([0, 1], False),
        "yes it is": ([], False),
        "9 8 7. 6. 5. 4. 3. 2. 1. 9. 8. 7. 6. 5. 4. 3.": ([], False),
    }
    items = [
        ORIGINAL_QUESTION,
        SHORT_QUESTION,
        ORIGINAL_QUESTION,
        "yes it is",
        "1. " * 20,
        None,
        "",
    ]
    texts = [f"{prose(n)}. {text}. {prose(-n)}" for n, text in enumerate(cases)]
    report_df = contamination_report(documents(spark, texts), benchmark(spark, items))
    actual = [
        row[1:] for row in rows(report_df, "doc_id", "item_ids", "reparameterised")
    ]
    assert dict(zip(cases, actual)) == cases


def test_normalises_number_and_unit_spellings(spark):
    make_question = (
        "a rope of {} is cut from a coil, and then another rope of {} is cut from the same coil"
    ).format
    cases = {
        make_question("1 foot", "one ft"): True,
        make_question("seven kilometres", "7 km"): True,
        make_question("3/4 inch", "3/4 inches"): True,
        make_question("3/4 inch", "4/3 inches"): False,
        make_question("7 km", "8 km"): False,
        make_question("7 km", "7 miles"): False,
    }
    items = benchmark(spark, [make_question("12 yards", "12 yards")])
    actual = rows(
        contamination_report(documents(spark, cases), items), "doc_id", "contaminated"
    )
    assert actual == list(enumerate(cases.values()))


def test_detects_questions_consisting_mostly_of_parameters(spark):
    items = [
        "Tom runs 5 km in 30 minutes. How far does Tom run in 2 hours?",
        "What is 15 percent of 80?",
        "Sort these from the least: " + ", ".join(map(str, range(20))),
    ]
    numbers = ", ".join(map(str, range(50, 70)))
    cases = {
        "Mia runs 8 km in 45 minutes. How far does Mia run in 3 hours?": ([0], 1, True),
        "Mia runs 8 km in 45 minutes. How far does Leo run in 3 hours?": ([], 0, False),
        "What is 20 percent of 90?": ([1], 1, True),
        "Oslo is 20 km of 90.": ([], 0, False),
        f"Sort these from the least: {numbers}": ([2], 1, True),
        numbers: ([], 0, False),
    }
    texts = [f"{prose(n)}. {text} {prose(-n)}" for n, text in enumerate(cases)]
    docs = documents(spark, texts)
    items = benchmark(spark, items)
    report = contamination_report(docs, items)
    report = rows(report, "doc_id", "item_ids", "coverage", "reparameterised")
    assert dict(zip(cases, (row[1:] for row in report))) == cases
    assert rows(drop_contaminated(docs, items), "doc_id") == [(1,), (3,), (5,)]


def test_windows_do_not_cross_document_boundaries(spark):
    halves = [prose(1, 20)[:50], prose(1, 20)[50:]]
    docs = documents(spark, ["why is the", "straße so green", *halves]).coalesce(1)
    assert drop_contaminated(docs, benchmark(spark, [SHORT_QUESTION])).count() == 4


@pytest.mark.parametrize("max_words", [bloom.MAX_WORDS, 4])
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, max_words):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    hashes = spark.range(20_000).select(F.xxhash64("id")).toArrow()[0].to_numpy()
    candidate_indices = bloom.BloomFilter.of(
        spark.range(1000), F.xxhash64("id")
    ).candidates(hashes)
    assert np.array_equal(candidate_indices[:1000], np.arange(1000))
    assert len(candidate_indices) < 1100 or max_words == 4


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    items = benchmark(spark, [LONG_TEXT[-200:], prose(8), prose(7)])
    actual = rows(contamination_report(docs, items), "doc_id", "contaminated")
    assert [row[:1] for row in actual] == get_edge_case_ids()
    assert [doc_id for doc_id, contaminated in actual if contaminated] == [None, 4]
    clean_df = drop_contaminated(docs, items)
    assert (clean_df.columns, clean_df.count()) == (docs.columns, len(actual) - 2)
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(actual)
    assert contamination_report(documents(spark, []), items).isEmpty()
