"""All posts and car models here are made up for the tests."""

from statloom.plans.community import queries, scores
from statloom.plans.community.terms import build_english_lexicon
from tests.samples import make_timestamp
from tests.support import rows, table, write_tables


def test_score_posts_counts_sentiment_terms_and_flags_incidents(spark):
    cases = {
        "GREAT car, so quiet.": (2, 0, False),
        "Good seats, bad brakes": (1, 1, False),
        "I don’t recommend it": (0, 1, False),
        "not at all good": (0, 1, False),
        "Two recalls and it crashed, many defects": (0, 0, True),
        "Not very good, and it caught\nfire": (0, 1, True),
        "No recall so far and never disappointed": (1, 0, False),
        "It isn't fast but 'reliable'": (1, 0, False),
        "Goodyear badge on the dash": (0, 0, False),
        "filler " * 50_000 + "unsafe after the recall": (0, 1, True),
        "a'" * 50_000: (0, 0, False),
        "": (0, 0, False),
        None: (0, 0, False),
    }
    posts_df = table(
        spark, "car_posts", [(n, None, None, text) for n, text in enumerate(cases)] * 2
    )
    scored_df = scores.score_posts(posts_df, build_english_lexicon(spark))
    actual = rows(scored_df, "post_id", "n_positive", "n_negative", "incident")
    assert [post[1:] for post in actual] == list(cases.values())


def test_word_cloud_handles_dirty_lexicon(spark, tmp_path):
    terms = [("WICKED", "positive"), ("wicked", "negative"), ("good", "positive")]
    terms += [
        ("good", "positive"),
        ("won’t", "negation"),
        ("a", "stop"),
        ("car ", "stop"),
    ]
    texts = ["A good good car", "wicked", "Won't be good", "good Van"]
    posts = [(n, "", None, text) for n, text in enumerate(texts)]
    data_dir = write_tables(
        spark,
        tmp_path,
        car_posts=[*posts, *posts, (9, None, None, "good")],
        opinion_terms=[(n, *entry) for n, entry in enumerate([*terms, (None, None)])],
    )
    assert rows(queries.opinion_word_cloud(spark, data_dir).drop("model")) == [
        ("negative", 1, "be", 1, 1.0),
        ("negative", 2, "good", 1, 1.0),
        ("positive", 1, "good", 3, 1.0),
        ("positive", 2, "car", 1, 1 / 3),
        ("positive", 3, "van", 1, 1 / 3),
    ]


def test_alert_requires_incident_and_sentiment_shift(spark, tmp_path):
    # Each model maps to its post texts for a baseline day and for five days later.
    texts_by_model = {
        "turned": (["great"] * 3, ["awful defect", "bad", "I wouldn’t call it good"]),
        "turned later": (["great", "great", "it stalled"], ["bad"] * 3),
        "no incident": (["great"] * 3, ["bad", "bad", "bad, but no defects"]),
        "always disliked": (["bad"] * 3, ["awful defect", "bad", "bad"]),
        "still liked": (["great"] * 3, ["a recall", "good", "good", "good"]),
        "one voice": (["great"] * 3, ["awful defect"]),
        None: ([], ["awful defect"] * 3),
    }
    posts = [
        (model, make_timestamp(day), text)
        for model, daily_texts in texts_by_model.items()
        for day, texts in zip((0, 5), daily_texts)
        for text in texts
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        car_posts=[(n, *post) for n, post in enumerate(posts)] * 3,
        opinion_terms=[
            (n, *entry) for n, entry in enumerate(rows(build_english_lexicon(spark)))
        ],
    )
    alerts_df = queries.community_issue_alerts(spark, data_dir).filter("alert")
    assert rows(alerts_df, "model", "day", "n_posts", "incident_post_id") == [
        ("turned", make_timestamp(5).date(), 3, 3),
        ("turned later", make_timestamp(5).date(), 3, None),
    ]
