"""Test the corpus jobs on the sample tables and the pipeline on a corpus with known data quality issues."""

from __future__ import annotations

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import pairwise

import pytest

import corpus_pipeline
from tallyward.llm import queries
from tallyward.llm.storage import store
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    make_df,
    generate_text,
    get_tokenizer_path,
    with_edge_case_rows,
)

# Maps each job to the input table its output matches row for row (if any) and its leading output columns.
JOBS = {
    queries.url_verdicts: (
        "pages",
        "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    ),
    queries.class_model_scores: (
        "documents",
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double",
    ),
    queries.near_duplicates: (
        "documents",
        "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    ),
    queries.balanced_shards: (
        "documents",
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int",
    ),
    queries.toxicity_scores: (
        "documents",
        "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    ),
    queries.nearest_neighbours: (
        None,
        "query_id:bigint,rank:int,vec_id:bigint,score:double",
    ),
    queries.packed_pieces: (
        None,
        "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint",
    ),
    queries.byte_bpe_round_trip: (
        "documents",
        "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    ),
    queries.page_texts: (
        "pages",
        "page_id:bigint,url:string,text:string,n_chars:bigint",
    ),
    queries.quality_verdicts: (
        "documents",
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
        "base_failed:boolean,kept:boolean",
    ),
}


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Run the jobs concurrently, since a single job this small leaves most cores idle."""
    get_tokenizer_path(queries.PACKING_TOKENIZER)
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(
                lambda job=job: store(job(spark.newSession(), f"{data_dir}/sf0.001"))
            )
            for job in JOBS
        }


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_output_has_expected_schema_and_keys(spark, data_dir, results, job):
    (table, schema_prefix), result_df = JOBS[job], results[job].result()
    assert result_df.schema.simpleString().startswith(f"struct<{schema_prefix}")
    assert not result_df.isEmpty()
    if table:
        key_col = result_df.columns[0]
        assert_same_rows(
            result_df.select(key_col),
            queries.read_corpus_table(spark, f"{data_dir}/sf0.001", table).select(
                key_col
            ),
        )


def write_corpus(spark, corpus_dir, doc_rows, label_rows):
    get_tokenizer_path(queries.PACKING_TOKENIZER)
    documents(spark, doc_rows).write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, label_rows, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )


def test_each_stage_removes_exactly_the_expected_rows(spark, target, monkeypatch):
    rng = random.Random(1)
    clean = [*(generate_text(rng, 80) for _ in range(99)), generate_text(rng, 10_000)]
    # The insults are made-up words.
    toxic = [f"{generate_text(rng, 80)} grobnak snerfle" for _ in range(30)]
    low_quality = [generate_text(rng, 80).replace(" ", " | ") for _ in range(10)]
    near_duplicates = [f"{text} again" for text in clean[:10]]
    input_rows = with_edge_case_rows([*clean, *toxic, *low_quality, *near_duplicates])
    write_corpus(
        spark,
        target,
        input_rows,
        [(doc_id, int(doc_id >= 100)) for doc_id in range(125)],
    )

    stage_inputs = []

    def stage_spy(stage, spark, docs_df, corpus_dir):
        stage_inputs.append(rows(docs_df))
        return stage(spark, docs_df, corpus_dir)

    stages = [
        (name, partial(stage_spy, stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_df = corpus_pipeline.run(spark, target)

    expected_removals = [
        range(100, 130),
        [*range(130, 140), *range(150, 157)],
        [0, *range(140, 150)],
    ]
    for (before, after), removed_ids in zip(
        pairwise(map(Counter, stage_inputs)), expected_removals, strict=True
    ):
        assert after <= before
        assert sorted(row[0] for row in (before - after).elements()) == list(
            removed_ids
        )
    assert_same_rows(
        packed_df.filter("piece = 0").select("doc_id"),
        [row[:1] for row in stage_inputs[-1]],
    )
    assert packed_df.filter("piece > 0").count() > 0
    assert packed_df.filter(
        "offset + length > 4096 OR octet_length(ids) != 4 * length"
    ).isEmpty()


def test_empty_corpus_yields_no_sequences(spark, target):
    write_corpus(spark, target, [], [])
    assert rows(corpus_pipeline.run(spark, target)) == []
