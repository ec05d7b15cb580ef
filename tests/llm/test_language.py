from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, prose
from tillcast.llm.batches import lengths_to_offsets
from tillcast.llm.language import viterbi_decode, fit_languages, identify_languages
from tillcast.llm.queries import document_languages, read_corpus_table


@pytest.fixture(scope="module")
def model(spark):
    langs = list(SYLLABLES) * 5
    return fit_languages(
        documents(
            spark,
            [prose(seed, lang=lang) for seed, lang in enumerate(langs)],
            langs=langs,
        )
    )


def label(spark, model, texts):
    return (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )


def test_viterbi_matches_brute_force_search():
    offsets = lengths_to_offsets([4, 0, 6, 1, 6, 3, 0])
    scores = np.random.default_rng(0).normal(size=(offsets[-1], 3))
    actual = viterbi_decode(scores, offsets, penalty=0.7)
    for start, stop in pairwise(offsets):
        paths = np.array(list(product(range(3), repeat=stop - start)), int)
        path_scores = scores[np.arange(start, stop), paths].sum(axis=1) - 0.7 * (
            np.diff(paths) != 0
        ).sum(axis=1)
        assert actual[start:stop].tolist() == paths[path_scores.argmax()].tolist()


def test_segments_mixed_language_text_but_ignores_single_loanword(spark, model):
    english = prose(50, 30)
    german = prose(51, 60, "de")
    russian = prose(52, 2, "ru")
    text = f"😀 {english}. {german}, {russian}!"
    mixed_row, loanword_row = label(
        spark, model, [text, f"{english} schungkeit {english}"]
    )
    spans = [(span.lang, text[span.start : span.end]) for span in mixed_row.lang_spans]
    assert spans == [("en", english), ("de", german), ("ru", russian)]
    assert mixed_row.lang_pred == "de" and 0.5 < mixed_row.score < 0.75
    assert [span.lang for span in loanword_row.lang_spans] == ["en"]


def test_unicode_script_restricts_candidate_languages(spark, model):
    unseen_cyrillic, unseen_latin, unknown_script = label(
        spark, model, ["жжж ффф", "qqq xxx", "日本語"]
    )
    assert unseen_cyrillic.lang_pred in ("ru", "uk") and unseen_latin.lang_pred in (
        "en",
        "de",
    )
    assert unknown_script.lang_pred in SYLLABLES


def test_texts_without_letters_are_undetermined(spark, model):
    rows = label(spark, model, [None, "", "12 + 3 😀", "́"])
    assert {(row.lang_pred, row.score, len(row.lang_spans)) for row in rows} == {
        ("und", 0.0, 0)
    }


def test_handles_edge_cases_and_empty_training_set(odd_docs, no_docs):
    model = fit_languages(odd_docs)
    rows = identify_languages(odd_docs, model).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) and {row["_result"] for row in rows} == {
        "theirs"
    }
    assert all(
        row.lang_pred == ("en" if (row.text or "").strip() else "und") for row in rows
    )
    assert identify_languages(no_docs, model).collect() == []
    assert {
        row.lang_pred
        for row in identify_languages(odd_docs, fit_languages(no_docs)).collect()
    } == {"und"}


def test_held_out_accuracy(spark, chain_dir):
    ground_truth_df = read_corpus_table(spark, chain_dir, "documents")
    rows = (
        document_languages(spark, chain_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.97
    assert all(0 <= row.score <= 1 for row in rows)
