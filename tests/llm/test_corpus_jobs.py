"""Tests for each corpus pipeline stage and for the jobs that have a SQL equivalent."""

import hashlib
import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, replace_words
from tillcast.llm import queries, queries_sql
from tillcast.sources.folders import materialize


@pytest.mark.parametrize(
    ("job", "statement", "name", "key"),
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES, "pages", "page_id"),
        (
            queries.embedding_duplicates,
            queries_sql.EMBEDDING_DUPLICATES,
            "embeddings",
            "vec_id",
        ),
    ],
    ids=["archive", "embeddings"],
)
def test_job_matches_reference_sql(
    spark, sample_dir, tmp_path, job, statement, name, key
):
    df = queries.read_corpus_table(spark, sample_dir, name)
    df.union(df.filter(f"{key} < 9").withColumn(key, -1 - df[key])).write.parquet(
        f"{tmp_path}/{name}.parquet"
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{tmp_path}/{name}.parquet/*.parquet'"
        )
        assert_same_rows(job(spark, str(tmp_path)), pa.table(connection.sql(statement)))


def test_each_stage_processes_previous_stage_output(spark, chain_dir):
    labels = queries.read_corpus_table(spark, chain_dir, "labels").filter("quality = 1")
    high_quality_df = (
        queries.read_corpus_table(spark, chain_dir, "documents")
        .join(labels, "doc_id")
        .filter("n_chars > 3000")
    )
    first, second, third = (
        row.text for row in high_quality_df.orderBy("doc_id").take(3)
    )
    # The corrupted text and the credential are synthetic test data.
    texts = [
        first,
        first,
        replace_words(first, {9: "edit"}),
        f"{second} token=made-up-1",
        third.replace(" ", "### "),
    ]
    docs, results = documents(spark, texts), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, chain_dir))
        results[name] = sorted(docs.collect())

    assert [row.doc_id for row in results["quality"]] == [0, 1, 2, 3]
    assert [row.doc_id for row in results["near_duplicates"]] == [0, 3]
    redacted_texts = [first, f"{second} [REDACTED]"]
    assert [(row.text, row.n_chars) for row in results["secrets"]] == [
        (text, len(text)) for text in redacted_texts
    ]
    assert results["mixing"] == results["secrets"]
    for row, text in zip(results["tokens"], redacted_texts, strict=True):
        assert (row.decoded_sha256, row.n_tokens) == (
            hashlib.sha256(text.encode()).hexdigest(),
            len(row.ids),
        )


def test_stages_preserve_columns_of_edge_case_rows(spark, sample_dir, odd_docs):
    *schema_preserving_stages, (_, encode_tokens) = corpus_pipeline.STAGES
    input_rows = {tuple(row) for row in odd_docs.collect()}
    for _, stage in schema_preserving_stages:
        result = stage(spark, odd_docs, sample_dir)
        assert result.dtypes == odd_docs.dtypes
        assert set() < {tuple(row) for row in result.collect()} <= input_rows
    assert encode_tokens(spark, odd_docs, sample_dir).count() == odd_docs.count()


def test_pipeline_emits_each_text_at_most_three_times(spark, sample_dir):
    digest_counts = Counter(
        row.decoded_sha256 for row in corpus_pipeline.run(spark, sample_dir).collect()
    )
    assert len(digest_counts) > 100 and set(digest_counts.values()) == {1, 2, 3}


def test_jobs_run_without_package_installed_on_executors(sample_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from tillcast.llm import fingerprints, queries
from tillcast.session import start_session

spark, data = start_session("test", "local[2]", {{"spark.sql.shuffle.partitions": "2"}}), {sample_dir!r}
for job in (
    queries.archived_pages, queries.quality_scores, queries.toxicity_scores, queries.document_languages,
    queries.token_digests, queries.embedding_duplicates, queries.text_duplicates,
):
    job(spark, data).collect()
fingerprints.compare_versions(queries.read_corpus_table(spark, data, "documents"), "text", ["lang"]).collect()
"""
    command = [sys.executable, "-c", script]
    environment = {**os.environ, "PYTHONPATH": ""}
    result = subprocess.run(
        command, cwd=tmp_path, env=environment, capture_output=True, timeout=600
    )
    assert result.returncode == 0, result.stderr.decode()[-2000:]
