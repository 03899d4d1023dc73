"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the previous stage's output. Every stage preserves extra columns, regardless of their
names, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from marketbars.llm.decontamination import drop_contaminated
from marketbars.llm.mixing import MixturePlan, assign_cyclic_weights
from marketbars.llm.near_duplicates import drop_near_duplicates
from marketbars.llm.personal_data import mask_personal_data
from marketbars.llm.quality import QualityModel
from marketbars.llm.queries import (
    MIN_QUALITY,
    SOURCE_WEIGHTS,
    is_held_out,
    read_corpus_table,
)
from marketbars.runtime import new_folder, scratch_space


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``.

    Each row is scored on its text alone. Null text is treated as an empty string.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    model = QualityModel.train(read_corpus_table(spark, sf_dir, "documents"), labels)
    return docs.filter(model.score("text") >= MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster (80% shingle overlap).

    Rows with no words or no id are kept without clustering. Duplicate ids collapse to one row.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text shares a word 10-gram with a benchmark item. Null text is kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags. All rows are kept, and rows without PII are unchanged."""
    return mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, using the input's total word count as the budget.

    Returns one row per sample, with its position. A null source is treated as a separate source.
    Documents with no words are never sampled, and duplicate rows count once.
    """
    return MixturePlan.plan(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).documents()


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_people),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = new_folder(spark, name)
        # Clean up the stage's sketches and indexes as soon as its output is written.
        with scratch_space(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def main() -> None:
    """Run the pipeline and write the training mix, using the existing Spark configuration."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="new folder for the mix, in the order of its positions"
    )
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline")
    spark = builder.config("spark.ui.enabled", False).getOrCreate()
    with scratch_space(spark):
        run(spark, args.data).orderBy("position").write.parquet(args.output)


if __name__ == "__main__":
    main()
