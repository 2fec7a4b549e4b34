"""Pipeline that turns a raw corpus into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last return rows of ``docs``
with every column unchanged, regardless of its name. Empty input produces empty output, and nulls
are allowed in any column.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from statloom.llm.decontamination import drop_contaminated
from statloom.llm.inputs import read_benchmark, read_documents, read_training_labels
from statloom.llm.mixing import cycling_weights, mix_documents
from statloom.llm.packing import pack_documents, write_packed
from statloom.llm.simhash import drop_near_duplicates
from statloom.llm.tokenising import ByteBpe
from statloom.llm.toxicity import drop_toxic, train_toxicity_model
from statloom.session import build_session
from statloom.sources.scratch import materialize_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a classifier trained on the labelled documents in ``sf_dir``.

    Rows are scored independently. Null text is scored as an empty string, and a null language
    uses the default threshold. If there are no labels, no rows are dropped.
    """
    model = train_toxicity_model(
        read_documents(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of near-duplicates.

    Exact duplicates are also removed, and all texts without words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times to match source weights that cycle through 1, 2, 3.

    The null source is ordered last, and texts without words are excluded.
    """
    return mix_documents(docs, cycling_weights)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all rows, including duplicates. Null and empty texts add no tokens."""
    return pack_documents(docs, ByteBpe.from_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the sequences")
    options = parser.parse_args()
    write_packed(run(build_session("corpus-pipeline"), options.data), options.output)


if __name__ == "__main__":
    main()
