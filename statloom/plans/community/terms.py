"""Sentiment lexicon, text normalization and tokenization pattern."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.expressions import collection_literal

TERM_KINDS = ("positive", "negative", "incident", "negation", "stop")

# Letters, combining marks and digits, with single apostrophes between them.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]++(?:'[\p{L}\p{M}\p{Nd}]++)*+"

# English lexicon, including inflected forms, for callers without their own.
ENGLISH_TERMS = {
    "positive": """best better comfortable enjoy enjoyed enjoys excellent good great happy impressed
        love loved loves quiet recommend recommended recommends reliable safe satisfied smooth""",
    "negative": """angry avoid avoided avoids awful bad dangerous disappointed disappointing hate
        hated hates noisy poor refund refunds regret regrets regretted terrible unreliable unsafe
        worried worse worst""",
    "incident": """accident accidents breakdown breakdowns crash crashed crashes crashing defect
        defective defects failed failure failures fire fires lawsuit lawsuits malfunction
        malfunctioned malfunctions recall recalled recalls stalled stalling stalls""",
    "negation": """aren't can't cannot couldn't didn't doesn't don't hardly hasn't haven't isn't
        neither never no nor not wasn't weren't without won't wouldn't""",
    "stop": """a an and are as at be but by for from had has have i in is it its my of on or so that
        the this to was we were with""",
}


def build_english_lexicon(spark: SparkSession) -> DataFrame:
    """Return the built-in lexicon as a DataFrame of ``term`` and ``kind``."""
    entries = [
        {"term": term, "kind": kind}
        for kind, terms in ENGLISH_TERMS.items()
        for term in terms.split()
    ]
    return spark.tvf.inline(
        collection_literal(entries, "array<struct<term:string,kind:string>>")
    )


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and replace curly apostrophes with straight ones."""
    return F.replace(F.lower(text), F.lit("’"), F.lit("'"))


def build_word_flags(lexicon: DataFrame) -> DataFrame:
    """Return one row per lexicon ``word`` with a flag per kind. A word can have several kinds."""
    flags = (
        F.bool_or(F.col("kind").eqNullSafe(kind)).alias(kind) for kind in TERM_KINDS
    )
    return lexicon.groupBy(normalize_text("term").alias("word")).agg(*flags)
