"""Jobs that run the corpus operators with production settings over a directory of Parquet tables.

The tables are `documents` (doc_id, text), `labels` (doc_id, toxic), `pages` (page_id, url, html) and
`embeddings` (vec_id, embedding). Where an operator's output is large, its job returns a digest instead.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm import bpe, packing, url_filter
from tallyward.llm.class_model import score_documents
from tallyward.llm.html_text import extract_text
from tallyward.llm.jaccard_join import near_duplicate_classes
from tallyward.llm.neighbours import build_index
from tallyward.llm.quality_rules import assess_quality
from tallyward.llm.sharding import assign_shards
from tallyward.llm.storage import store
from tallyward.llm.toxicity import ToxicityModel, fit_toxicity
from tallyward.llm.url_filter import ALLOW, BLOCK, UrlRule

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
SHARDS = 16
TOXICITY_THRESHOLD = 0.3
NEIGHBOURS = 5
QUERY_ID_STEP = 50
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page using the rule for its URL, falling back to the rules for the URL's aliases."""
    pages = read_corpus_table(spark, source, "pages")
    declared_df = store(url_filter.extract_declared_aliases(pages))
    normalised_df = url_filter.derive_normalised_aliases(
        pages.select("url").union(declared_df.select("target"))
    )
    rules_df = url_filter.create_rules_df(spark, URL_RULES)
    classified_df = url_filter.classify_urls(
        pages.select("page_id", "url"), rules_df, declared_df.union(normalised_df)
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "alias_group", "alias_rule"
    )


def class_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a class-based bigram model, trained with one of seven folds held out."""
    held_out = _is_held_out(folds=7)
    scored_df = score_documents(
        read_corpus_table(spark, source, "documents"), ~held_out
    )
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        *scored_df.drop("doc_id", "trained_on").columns,
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with the minimum id in its connected component (shingle Jaccard threshold of 0.75)."""
    return near_duplicate_classes(read_corpus_table(spark, source, "documents"))


def balanced_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, keeping identical texts in the same shard.

    `law` names the metric being balanced. Adding a shard moves every shard boundary, so `grown_shard` is always null.
    """
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    docs = read_corpus_table(spark, source, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.unhex(F.md5(content)).alias("digest"),
    )
    return assign_shards(docs, SHARDS, "size", "digest", ["doc_id"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, source: str
) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, with one of four folds held out."""
    return fit_toxicity(
        docs, read_corpus_table(spark, source, "labels").filter(~_is_held_out(folds=4))
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    docs = read_corpus_table(spark, source, "documents")
    score = train_toxicity_model(spark, docs, source).score("text")
    scored_df = docs.select(
        "doc_id", _is_held_out(folds=4).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50, excluding self-matches."""
    vectors = read_corpus_table(spark, source, "embeddings")
    neighbours_df = build_index(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), NEIGHBOURS
    )
    return neighbours_df.withColumnRenamed("neighbour_id", "vec_id")


def build_token_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and split them into chunks that fit one sequence, each with its token `ids` and their CRC."""
    tokenized = packing.tokenize(
        docs, _tokenizer_file(tokenizer_dir, PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return packing.chunk_documents(tokenized).withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's sequence id and offset."""
    return packing.pack(
        build_token_chunks(
            read_corpus_table(spark, source, "documents"), tokenizer_dir
        ).drop("ids")
    )


def byte_bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and return digests of the token ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_file(_tokenizer_file(tokenizer_dir, BYTE_RANKS))
    return bpe.encode(read_corpus_table(spark, source, "documents"), vocabulary).select(
        "doc_id",
        (F.length("ids") / packing.ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_text(read_corpus_table(spark, source, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality counts and verdict. `base_failed` flags those too short or too repetitive."""
    quality_df = assess_quality(read_corpus_table(spark, source, "documents")).select(
        "doc_id", "quality.*"
    )
    base_failed = F.arrays_overlap(
        "failed", F.array(F.lit("n_words"), F.lit("repeat_word_ratio"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failure_reasons = F.array_join("failed", ",").alias("failed")
    return quality_df.select(
        "doc_id",
        *count_columns,
        base_failed.alias("base_failed"),
        "kept",
        failure_reasons,
    )


JOBS = {
    job.__name__: job
    for job in (
        url_verdicts,
        page_texts,
        quality_verdicts,
        toxicity_scores,
        class_model_scores,
        near_duplicates,
        nearest_neighbours,
        byte_bpe_round_trip,
        packed_pieces,
        balanced_shards,
    )
}


def _is_held_out(folds: int) -> Column:
    """Flag documents in the held-out fold, hashing only the id so the split is stable as the corpus grows."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 2,
        F.lit(False),
    )


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
