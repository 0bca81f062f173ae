"""Turn raw documents into packed training sequences: filter toxic and low-quality text, deduplicate, then pack.

    spark-submit corpus_pipeline.py <corpus folder> <output folder>

Each stage takes the Spark session, the previous stage's output and the corpus directory. The three filter stages
preserve the input columns regardless of their names, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyward.llm.jaccard_join import drop_near_duplicates
from tallyward.llm.packing import pack
from tallyward.llm.quality_rules import filter_by_quality
from tallyward.llm.queries import (
    TOXICITY_THRESHOLD,
    read_corpus_table,
    build_token_chunks,
    train_toxicity_model,
)
from tallyward.llm.storage import interim, store
from tallyward.llm.toxicity import drop_toxic
from tallyward.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on `labels`. Null or empty texts and duplicates are kept."""
    return drop_toxic(
        docs, train_toxicity_model(spark, docs, sf_dir), TOXICITY_THRESHOLD
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null or empty texts. Does not cap length or deduplicate."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Rows with no words or a null id are kept."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per text chunk, with its token ids, sequence and offset. Null text is treated as empty."""
    packed = pack(build_token_chunks(docs))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("jaccard_join", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with interim(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.corpus).write.parquet(options.output)
