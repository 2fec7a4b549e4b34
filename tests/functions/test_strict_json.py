import json
import random

from pyspark.sql import functions as F

from statloom.functions import strict_json
from tests.support import evaluate_column_function

INVALID = object()


def parse_reference_json(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return INVALID


def generate_corrupted_texts(original: str, n_mutations: int) -> list[str]:
    """Return every prefix of ``original`` plus variants with one character inserted or replaced."""
    rng = random.Random(0)
    texts = [original[:length] for length in range(len(original) + 1)]
    for _ in range(n_mutations):
        position = rng.randrange(len(original) + 1)
        suffix = original[position + rng.randrange(2) :]
        texts.append(original[:position] + rng.choice("\"\\{}[],:01e-. \tx'") + suffix)
    return texts


def test_is_json_matches_stdlib(spark):
    texts = generate_corrupted_texts(
        '{"a": {"b": [1, -2.5e3, null, true]}, "c": "x\\n\\"y\\u00e9"}', 1500
    )
    texts += [
        "1,2",
        "1]",
        '1,"x"]',
        "{} {}",
        "NaN",
        "null",
        " 1 ",
        '"a"',
        "[1,]",
        "{'a':1}",
        "01",
    ]
    actual = dict(
        zip(texts, evaluate_column_function(spark, strict_json.is_json, texts))
    )
    assert actual == {text: parse_reference_json(text) is not INVALID for text in texts}


def test_unquote_json_matches_stdlib(spark):
    texts = generate_corrupted_texts(
        json.dumps('{"label": "Réunion \\"east\\"\t/"}'), 1000
    )
    texts += [
        '""',
        ' "a"\n',
        '"a" "b"',
        '"a","b"',
        "12",
        '["a"]',
        '{"a":"b"}',
        '"\\ud83d\\ude00"',
    ]
    actual = dict(
        zip(texts, evaluate_column_function(spark, strict_json.unquote_json, texts))
    )
    parsed = {text: parse_reference_json(text) for text in texts}
    assert actual == {
        text: value if isinstance(value, str) else None
        for text, value in parsed.items()
    }


def test_accepts_very_long_strings_and_numbers(spark):
    def unquoted_length(text):
        return F.length(strict_json.unquote_json(text))

    assert evaluate_column_function(
        spark, unquoted_length, [json.dumps("x" * 21_000_000)]
    ) == [21_000_000]
    assert evaluate_column_function(
        spark, strict_json.is_json, ["0." + "3" * 2000]
    ) == [True]


def test_parse_json_field_does_not_coerce_types(spark):
    valid_cases = {
        '{"m": {"a": 1, "b": null}, "x": "y"}': {"a": 1.0, "b": None},
        '{"m": {}}': {},
    }
    non_numeric_values = ['"1"', '"NaN"', '""', "true", "[1]", "{}"]
    invalid_cases = [
        f'{{"m": {{"a": 1, "b": {value}}}}}' for value in non_numeric_values
    ]
    invalid_cases += ['{"M": {}}', '{"m": []}', '{"m": null}', '[{"m": {}}]', "3"]

    def parse_field(text):
        return strict_json.parse_json_field(text, "m", "map<string,double>")

    actual = evaluate_column_function(
        spark, parse_field, [*valid_cases, *invalid_cases]
    )
    assert actual == [*valid_cases.values(), *[None] * len(invalid_cases)]
