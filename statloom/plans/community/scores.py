"""Lexicon-based sentiment scores and word clouds for posts about cars.

A post is ``(post_id, model, posted_at, text)``, and rows with the same id are duplicates. The
lexicon is a table of ``term`` and ``kind``. It is applied with a join, so it can be any size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.operators.joins import exclude_keys, join_lookup
from statloom.operators.ranking import top_n_per_group
from statloom.plans.community.terms import (
    WORD_PATTERN,
    normalize_text,
    build_word_flags,
)
from statloom.sources.warehouse import Warehouse

SCORE_TABLE = "post_scores"

CLAUSE_DELIMITERS = ".,;:!?\n\r"
CLAUSE_CONJUNCTIONS = ("but",)

WORD_CLOUD_SIZE = 50


def score_posts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute ``n_positive``, ``n_negative``, their difference ``score`` and ``incident`` per post.

    A negation applies to the rest of its clause: "not at all good" is negative, and "no recall" is
    not an incident. Only lexicon matches and clause boundaries are shuffled, not the full text.
    """
    tokens = F.regexp_extract_all(
        normalize_text("text"), F.lit(f"{WORD_PATTERN}|[{CLAUSE_DELIMITERS}]"), 0
    )
    post_cols = ["post_id", "model", "posted_at"]
    words = posts.select(*post_cols, F.posexplode_outer(tokens).alias("place", "word"))
    flags = ["positive", "negative", "incident", "negation", "ends_clause"]
    flagged_tokens = (
        join_lookup(words, build_word_flags(lexicon), ["word"])
        .withColumn(
            "ends_clause", F.col("word").isin(*CLAUSE_DELIMITERS, *CLAUSE_CONJUNCTIONS)
        )
        .fillna(False, flags)
        # Keep the first token so that posts with no flagged tokens are not dropped.
        .filter(F.greatest(*flags) | (F.zeroifnull("place") == 0))
    )
    sorted_tokens = F.sort_array(F.collect_set(F.struct("place", *flags)))
    initial_state = _build_score_state(
        F.lit(False), F.lit(0).cast("bigint"), F.lit(0).cast("bigint"), F.lit(False)
    )
    scored = flagged_tokens.groupBy(*post_cols).agg(
        F.aggregate(sorted_tokens, initial_state, _update_score_state).alias("found")
    )
    return scored.select(*post_cols, "found.*").selectExpr(
        *post_cols,
        "n_positive",
        "n_negative",
        "n_positive - n_negative AS score",
        "incident",
    )


def store_scores(
    warehouse: Warehouse, posts: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Score the posts, overwrite the score table and return it."""
    return warehouse.replace(SCORE_TABLE, score_posts(posts, lexicon))


def word_clouds(
    posts: DataFrame, scores: DataFrame, lexicon: DataFrame, n: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return the ``n`` most frequent words per model and post sentiment (positive or negative).

    Stop words and negations are excluded. ``weight`` is a word's count over its group's maximum.
    """
    sentiment = (
        F.when(F.col("score") > 0, "positive").otherwise("negative").alias("opinion")
    )
    non_neutral = scores.filter("score <> 0 AND model IS NOT NULL").select(
        "post_id", "model", sentiment
    )
    texts = (
        posts.select("post_id", "text")
        .dropDuplicates(["post_id"])
        .join(non_neutral, "post_id")
    )
    word = F.explode(
        F.regexp_extract_all(normalize_text("text"), F.lit(WORD_PATTERN), 0)
    ).alias("word")
    group_cols = ["model", "opinion"]
    counts = (
        texts.select(*group_cols, word)
        .groupBy(*group_cols, "word")
        .agg(F.count("*").alias("n"))
    )
    filtered_counts = exclude_keys(
        counts, ["word"], build_word_flags(lexicon).filter("stop OR negation")
    )
    top_words = top_n_per_group(filtered_counts, group_cols, [F.desc("n"), "word"], n)
    weight = F.col("n") / F.max("n").over(Window.partitionBy(*group_cols))
    return top_words.select(*group_cols, "rank", "word", "n", weight.alias("weight"))


def _build_score_state(
    negated: Column, n_positive: Column, n_negative: Column, incident: Column
) -> Column:
    return F.struct(
        negated.alias("negated"),
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        incident.alias("incident"),
    )


def _update_score_state(so_far: Column, mark: Column) -> Column:
    negated = so_far["negated"]
    is_positive = F.when(negated, mark["negative"]).otherwise(mark["positive"])
    is_negative = F.when(negated, mark["positive"]).otherwise(mark["negative"])
    return _build_score_state(
        (negated | mark["negation"]) & ~mark["ends_clause"],
        so_far["n_positive"] + is_positive.cast("int"),
        so_far["n_negative"] + is_negative.cast("int"),
        so_far["incident"] | (mark["incident"] & ~negated),
    )
