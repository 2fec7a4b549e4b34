import random
import re
from collections import Counter

import pytest

from statloom.llm.line_frequency import LineLimits, remove_frequent_lines
from statloom.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    get_edge_case_ids,
    prose,
)
from tests.support import evaluate_column_function, get_executed_plan, rows


def counted_by_hand(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(2)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "\t",
        "\r",
        "#",
        "😀",
        "\u00a0",
        "\x85",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments[: n % 10 + 3], k=n)) for n in range(300)]
    texts += [row[1] for row in EDGE_CASE_ROWS] + [
        "a " * 100_000,
        "\n".join(map(str, range(100_000))),
    ]
    assert evaluate_column_function(spark, text_statistics, texts) == list(
        map(counted_by_hand, texts)
    )


def test_removes_frequent_lines_per_host(spark):
    footers = [
        "Page 1 of 12 | Imprint",
        "page 7 of 9 -- IMPRINT\r",
        "Page 30 of 31: imprint!",
    ]
    shop_rows = [
        (n, f"{prose(n)}\n\n---\n{footers[n % 3]}", None, "shop") for n in range(4)
    ]
    blog_rows = [
        (n, f"{prose(n)}\n{footers[0]}\n{footers[0]}", None, "blog") for n in (4, 5, 6)
    ]
    boilerplate_row = (7, f"{footers[0]}\nshort\n{footers[1]}", None, "shop")
    docs = documents(spark, [*shop_rows, *blog_rows, *blog_rows, boilerplate_row])
    cleaned_df = remove_frequent_lines(
        docs, limits=LineLimits(max_documents=3, max_share=1.0)
    )
    assert "Python" not in get_executed_plan(cleaned_df)
    assert rows(cleaned_df, "doc_id", "clean_text", "n_removed_lines", "depleted") == [
        *((n, f"{prose(n)}\n\n---", 1, False) for n in range(4)),
        *sorted((n, text, 0, False) for n, text, *_ in blog_rows * 2),
        (7, "short", 2, True),
    ]


def test_small_host_uses_share_threshold(spark):
    def make_host_rows(host: str | None, first_id: int, n_docs: int) -> list[tuple]:
        texts = (
            prose(n) + "\nmenu" * (n < first_id + 3)
            for n in range(first_id, first_id + n_docs)
        )
        return [(n, text, None, host) for n, text in enumerate(texts, first_id)]

    cleaned_df = remove_frequent_lines(
        documents(spark, make_host_rows(None, 0, 5) + make_host_rows("large", 5, 100))
    )
    assert rows(cleaned_df.filter("removed_chars = 4"), "doc_id") == [(0,), (1,), (2,)]


@pytest.mark.parametrize("count_copies", [False, True])
def test_duplicated_article_keeps_body_unless_copies_are_counted(spark, count_copies):
    texts = [f"{prose(max(n, 20))}\nmenu" for n in range(40)]
    limits = LineLimits(count_copies=count_copies)
    cleaned_df = remove_frequent_lines(documents(spark, texts), limits=limits)
    assert rows(cleaned_df, "doc_id", "clean_text", "depleted") == [
        *((n, "" if count_copies else prose(20), count_copies) for n in range(21)),
        *((n, prose(n), False) for n in range(21, 40)),
    ]


def test_handles_edge_case_rows(spark):
    actual = rows(
        remove_frequent_lines(make_edge_case_documents(spark)),
        "doc_id",
        "clean_text",
        "depleted",
    )
    assert [row[:1] for row in actual] == get_edge_case_ids()
    assert Counter(row[1] for row in actual) == Counter(
        row[1] or "" for row in EDGE_CASE_ROWS
    )
    assert [doc_id for doc_id, _, depleted in actual if depleted] == [1, 2, 3]
    assert remove_frequent_lines(documents(spark, [])).isEmpty()
