"""The files and copyright holders are made up for the tests."""

import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from statloom.llm.licences import LicenceMatcher, scan_licences
from tests.llm.corpus import (
    LONG_TEXT,
    make_edge_case_documents,
    get_edge_case_ids,
    prose,
)
from tests.support import create_df, rows

FILE_SCHEMA = "doc_id BIGINT, path STRING, text STRING"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


@pytest.fixture(scope="module")
def matcher() -> LicenceMatcher:
    return LicenceMatcher()


def test_identifies_every_template_in_wrapped_comment(matcher):
    for licence, notice in TEMPLATES:
        comment = textwrap.indent(textwrap.fill(" ".join(notice.split()), 72), "# ")
        text = f"# Copyright 2020 Example Ltd. All rights reserved.\n{comment}\n\n{prose(1)}"
        assert matcher.match(text)[0] == licence, notice


@pytest.mark.parametrize(
    "text, licence",
    [
        (f"{prose(1)}. {APACHE} {prose(2)}", "Apache-2.0"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Distributed under the MIT licence", "MIT"),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        ("(c) 2021 Example Ltd. All rights reserved.", ALL_RIGHTS_RESERVED),
        ("She lost her driving license under the old bridge.", None),
        ("The permission of the House of Commons was granted.", None),
    ],
    ids=range(7),
)
def test_matches_paraphrased_notices_and_ignores_unrelated_text(matcher, text, licence):
    assert matcher.match(text)[0] == licence


def test_matches_notice_at_end_of_long_text(matcher):
    assert matcher.match(f"{LONG_TEXT}\n{MIT}") == ("MIT", pytest.approx(1))


def test_cosine_similarity_matches_dense_reference():
    rare_idf = 1 + np.log(2)
    repeated_tf = 1 + np.log(2)
    # The terms are a, b, "a b", "a a", z and "b z"; only a is in both templates.
    template_vec = np.array([1, rare_idf, rare_idf, 0, 0, 0])
    text_vec = np.array([repeated_tf, *[rare_idf] * 5])
    similarity = (
        template_vec
        @ text_vec
        / np.linalg.norm(template_vec)
        / np.linalg.norm(text_vec)
    )
    best_match = LicenceMatcher([("one", "a b"), ("two", "a c")]).nearest(
        ["a", "a", "b", "z"]
    )
    assert best_match[:2] == ("one", pytest.approx(similarity))


def test_inherits_licence_from_nearest_licence_file(spark):
    cases = {
        ("app/LICENSE.md", MIT): ("MIT", "licence_file"),
        ("app/COPYING", "see the other file"): (None, "licence_file"),
        ("app/main.py", "pass"): ("MIT", "inherited"),
        ("./app//a/b/c/deep.py", None): ("MIT", "inherited"),
        ("app/a/own.py", f"// {APACHE}"): ("Apache-2.0", "header"),
        ("app/vendor/licence", APACHE): ("Apache-2.0", "licence_file"),
        ("app/vendor/x/lib.py", ""): ("Apache-2.0", "inherited"),
        ("app/vendored/lib.py", ""): ("MIT", "inherited"),
        ("app/secret/LICENSE", "Terms of our own."): (None, "licence_file"),
        ("app/secret/plan.txt", ""): (None, "inherited"),
        ("application/main.py", ""): (None, "none"),
        ("licensed_goods.txt", ""): (None, "none"),
        (None, MIT): ("MIT", "header"),
    }
    result_df = scan_licences(
        create_df(spark, FILE_SCHEMA, [(n, *file) for n, file in enumerate(cases)])
    )
    assert [row[1:] for row in rows(result_df, "doc_id", "licence", "basis")] == list(
        cases.values()
    )


def test_breaks_ties_between_root_licence_files_by_path(spark):
    files_df = create_df(
        spark,
        FILE_SCHEMA,
        [(1, "LICENSE-B", MIT), (2, "LICENSE-A", MIT), (3, "a/b", "")],
    )
    assert rows(scan_licences(files_df), "doc_id", "declared_in")[2] == (3, "LICENSE-A")


def test_handles_edge_case_rows(spark):
    result_df = scan_licences(
        make_edge_case_documents(spark).withColumn("path", F.col("source"))
    )
    assert rows(result_df, "doc_id", "basis") == [
        (*row, "none") for row in get_edge_case_ids()
    ]
    assert scan_licences(create_df(spark, FILE_SCHEMA, [])).isEmpty()
