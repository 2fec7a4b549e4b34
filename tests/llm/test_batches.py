from pyspark.sql import functions as F

from statloom.llm.batches import BATCH_BYTES, BATCH_BYTES_SETTING, map_partitions
from statloom.session import session_settings


def count_rows_per_batch(spark, n_texts: int, text_bytes: int) -> list[int]:
    text_col = F.repeat((F.col("id") % 10).cast("string"), text_bytes)
    texts_df = spark.range(n_texts, numPartitions=1).select(text_col.alias("text"))
    counts_df = map_partitions(
        texts_df, lambda batches: [{"n": list(map(len, batches))}], "n INT"
    )
    return [row.n for row in counts_df.collect()]


def test_byte_limit_caps_rows_per_batch(spark):
    batch_sizes = count_rows_per_batch(spark, 20, BATCH_BYTES // 4)
    assert sum(batch_sizes) == 20 and max(batch_sizes) <= 5


def test_oversized_texts_produce_single_row_batches(spark):
    assert count_rows_per_batch(spark, 3, 2 * BATCH_BYTES) == [1, 1, 1]


def test_session_config_overrides_default_batch_size(spark):
    with session_settings(spark, {BATCH_BYTES_SETTING: str(8 * BATCH_BYTES)}):
        assert count_rows_per_batch(spark, 20, BATCH_BYTES // 4) == [20]
