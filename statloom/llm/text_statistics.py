"""Counts of words, symbols and repetition in a text, from built-in functions only."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.expressions import let
from statloom.llm.documents import WORD

SYMBOL = "[#*$%&|<>]"

REPEAT_WINDOW_WORDS = 5


def text_statistics(text: Column) -> Column:
    """A struct of five counts, all zero for a null or empty text.

    * ``n_words``, and ``word_chars``, the code points in them;
    * ``n_symbols``: characters that are typical of markup and junk;
    * ``n_dup_lines``: lines with a word that equal an earlier line;
    * ``n_repeat_words``: words inside any five-word window that occurs more than once.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def counts(words: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": let(
                _window_hashes(words), _count_words_in_repeated_windows
            ),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in values.items())
        )

    return let(F.regexp_extract_all(text, F.lit(WORD), 0), counts)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _window_hashes(words: Column) -> Column:
    def windows(hashes: Column) -> Column:
        firsts = F.slice(
            hashes, 1, F.greatest(F.size(hashes) - REPEAT_WINDOW_WORDS + 1, F.lit(0))
        )
        rest = range(1, REPEAT_WINDOW_WORDS)
        return F.transform(
            firsts, lambda head, i: F.xxhash64(head, *(hashes[i + k] for k in rest))
        )

    return let(F.transform(words, lambda word: F.xxhash64(word)), windows)


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Sorting puts equal windows side by side, which keeps long texts from taking square time."""

    def starts_of_repeats(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            return entry["hash"].isin(
                F.get(ordered, i - 1)["hash"], F.get(ordered, i + 1)["hash"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        whole = F.lit(REPEAT_WINDOW_WORDS)
        added = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), whole)
        )
        return F.aggregate(added, F.lit(0), lambda total, n: total + n)

    placed = F.transform(
        windows, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
    )
    repeated = let(let(F.sort_array(placed), starts_of_repeats), covered)
    return F.when(_count_duplicates(windows) > 0, repeated).otherwise(0)
