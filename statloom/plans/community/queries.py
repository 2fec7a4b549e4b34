"""Predefined queries on ``car_posts``. Each stores the scores in a new scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.layout import repartition_small_scan
from statloom.plans.community.opinion import run_issue_alerts
from statloom.plans.community.scores import store_scores, word_clouds
from statloom.sources.tables import read_tables
from statloom.sources.warehouse import Warehouse


def post_opinion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's positive and negative term counts, sentiment score and incident flag."""
    return store_scores(*_prepare_inputs(spark, data_dir))


def opinion_word_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words and weights for each model's positive and negative word clouds."""
    warehouse, posts, lexicon = _prepare_inputs(spark, data_dir)
    return word_clouds(posts, store_scores(warehouse, posts, lexicon), lexicon)


def community_issue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's daily sentiment, flagged where it turns negative after an incident."""
    return run_issue_alerts(*_prepare_inputs(spark, data_dir))


def _prepare_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DataFrame, DataFrame]:
    posts, lexicon = read_tables(spark, data_dir, "car_posts", "opinion_terms")
    return (
        Warehouse.scratch(spark, "community"),
        repartition_small_scan(posts, "post_id"),
        lexicon,
    )
