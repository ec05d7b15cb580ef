import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, table, replace_words
from tillcast.llm.labelled import SampleLimits, labelled_sample
from tillcast.llm.quality import fit_quality, score_quality
from tillcast.llm.queries import quality_scores, read_corpus_table, toxicity_scores
from tillcast.llm.toxicity import fit_toxicity, score_toxicity

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
INSULTS = ["nincompoop", "blockhead", "dunderpate"]


def junk(seed: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    return prose(seed).replace(" ", random.Random(seed).choice(["### ", " | ", "!!! "]))


def abusive(seed: int, insults=INSULTS) -> str:
    """Generate synthetic toxic text by replacing three words with insults."""
    return replace_words(
        prose(seed), dict(zip((7, 40, 90), random.Random(seed).choices(insults, k=3)))
    )


def collect_scores(score_fn, spark, model, texts) -> np.ndarray:
    return np.array(
        [
            row.score
            for row in score_fn(documents(spark, texts), model)
            .orderBy("doc_id")
            .collect()
        ]
    )


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        (junk, abusive, prose, prose, prose)[seed % 5](seed) for seed in range(300)
    ]
    labels = [(seed, int(seed % 5 != 0), int(seed % 5 == 1)) for seed in range(300)]
    return documents(spark, texts), table(spark, LABEL_SCHEMA, labels)


def test_quality_model_classifies_unseen_texts_without_truncation(spark, training):
    junk_suffix_text = prose(1) + " " + " ".join(junk(seed) for seed in range(600, 640))
    texts = [prose(500), prose(501, 50_000), None, "", junk(502), junk_suffix_text]
    good, long_good, null, empty, bad, mostly_bad = collect_scores(
        score_quality, spark, fit_quality(*training), texts
    )
    assert min(good, long_good) > 0.9 and max(bad, mostly_bad) < 0.1
    assert null == empty == pytest.approx(0.8, abs=0.01)


def test_toxicity_model_generalizes_to_unseen_misspellings(spark, training):
    model = fit_toxicity(*training)
    misspelled_texts = [
        abusive(seed, ["nincompooop", "blockheadd", "dunderpat3"])
        for seed in range(500, 520)
    ]
    texts = [
        *misspelled_texts,
        *[prose(seed) for seed in range(500, 520)],
        prose(1, 50_000),
        "",
    ]
    scores = collect_scores(score_toxicity, spark, model, texts)
    assert np.mean(scores[:20] >= 0.5) >= 0.9 and scores[20:].max() < 0.5

    exp_logits = np.exp(model.embed(texts) @ model.weights + model.bias)
    assert scores == pytest.approx(exp_logits[:, 1] / exp_logits.sum(axis=1), abs=1e-4)


def test_labelled_sample_respects_limits_and_skips_invalid_labels(spark):
    docs = documents(spark, [f"{doc_id:010}" for doc_id in range(100)] + ["x" * 21])
    labels = [(doc_id, int(doc_id >= 10), 0) for doc_id in range(2, 101)]
    edge_cases = [
        (0, 0, 0),
        (0, 1, 0),
        (1, None, 0),
        (1, 7, 0),
        (2, 0, 0),
        (None, 0, 0),
        (500, 0, 0),
    ]
    sample = labelled_sample(
        docs,
        table(spark, LABEL_SCHEMA, labels + edge_cases),
        "quality",
        SampleLimits(50, 320),
    )
    assert np.bincount(sample.labels).tolist() == [8, 32]
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(91 / 99)


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
def test_handles_edge_cases_and_missing_labels(spark, odd_docs, no_docs, fit, score):
    model = fit(
        odd_docs,
        table(
            spark,
            LABEL_SCHEMA,
            [(1, 0, 0), (2, 0, 0), (3, 1, 1), (4, 1, 1), (5, None, None)],
        ),
    )
    scored_df = score(odd_docs, model)
    assert scored_df.columns == odd_docs.columns
    assert [0 <= row.score <= 1 for row in scored_df.collect()] == [True] * len(
        EDGE_CASE_TEXTS
    )
    assert score(no_docs, model).collect() == []
    assert {
        row.score
        for row in score(
            odd_docs, fit(no_docs, table(spark, LABEL_SCHEMA, []))
        ).collect()
    } == {0.5}


@pytest.mark.parametrize(
    ("job", "label"), [(quality_scores, "quality"), (toxicity_scores, "toxic")]
)
def test_held_out_accuracy_without_label_leakage(
    spark, chain_dir, tmp_path, job, label
):
    labels = read_corpus_table(spark, chain_dir, "labels")
    true_labels = dict(labels.select("doc_id", label).collect())
    rows = sorted(job(spark, chain_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        > 0.93
    )

    is_held_out = col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    labels.withColumn(label, when(~is_held_out, col(label))).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{chain_dir}/documents.parquet")
    assert sorted(job(spark, str(tmp_path)).collect()) == rows
