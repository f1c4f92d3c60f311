"""Builds training data: quality filtering, deduplication, decontamination, redaction and mixing.

Each stage takes the session, the previous stage's output, and the corpus directory, which contains
the labels and the benchmark. All stages except the last preserve their input columns, whatever
their names. Every stage processes untruncated text and returns empty output for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyfold.llm.corpus import read_table
from tallyfold.llm.credentials import redact_secrets
from tallyfold.llm.curriculum import build_training_order
from tallyfold.llm.decontamination import drop_contaminated
from tallyfold.llm.jaccard_join import drop_near_duplicates
from tallyfold.llm.quality import drop_low_quality, train_quality_classifier
from tallyfold.session import build_session
from tallyfold.sources.scratch import materialize_and_clean_up


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled part of the corpus.

    Null text is scored as empty text. Duplicate rows are either all kept or all dropped.
    """
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_low_quality(docs, train_quality_classifier(corpus, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (shingle Jaccard threshold of 0.8).

    Duplicate rows are reduced to one. Rows with no words or no id are not grouped and are all kept.
    """
    return drop_near_duplicates(docs, words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share ten consecutive words with a benchmark item.

    Rows with null or empty text are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, keeping all rows including duplicates. Null text stays null."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and order documents, adding ``epoch``, ``position`` and the word count ``taken``."""
    return build_training_order(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir`` and return the documents in training order.

    Each intermediate result is materialized as Parquet in the shared directory. It is deleted as
    soon as the next one is written, so at most two exist at a time.
    """

    def run_stages(num_stages: int) -> DataFrame:
        _, stage = STAGES[num_stages - 1]
        if num_stages == 1:
            return stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
        return stage(
            spark, materialize_and_clean_up(run_stages, num_stages - 1), sf_dir
        )

    return run_stages(len(STAGES))


def main() -> None:
    """Write the training data as Parquet files whose names sort in training order."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a folder that does not exist yet")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
