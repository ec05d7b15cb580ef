"""Span-level language identification.

Each word is scored against every language using character n-grams, excluding languages that do not use the word's
script. Viterbi decoding over the words, with a penalty for each language switch, then segments mixed-language text
into spans.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct

from tillcast.errors import ModelError
from tillcast.llm.batches import (
    as_lists,
    as_structs,
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_string_slices,
    make_text_udf,
    iter_text_slices,
)
from tillcast.llm.frames import with_fields
from tillcast.llm.words import Words, character_mask, folding_table

UNDETERMINED = "und"

# Limits the model, which has one column per language, to 128 MB.
MAX_LANGUAGES = 500

# Recognized Unicode scripts. All other letters share one additional script id.
SCRIPTS = (
    "Arabic Armenian Bengali Cyrillic Devanagari Ethiopic Georgian Greek Gujarati Gurmukhi Han Hangul Hebrew Hiragana "
    "Kannada Katakana Khmer Lao Latin Malayalam Myanmar Oriya Sinhala Tamil Telugu Thai Tibetan"
).split()

RESULT_TYPE = "lang_pred string, score double, lang_spans array<struct<start: bigint, end: bigint, lang: string>>"

_NGRAM_ORDERS = range(1, 5)
_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_NUM_COUNTERS = _NUM_BUCKETS + len(SCRIPTS) + 1

# A language uses a script if at least this fraction of its words start in that script.
_MIN_SCRIPT_FRACTION = 0.02

# Weight of the pooled n-gram frequencies of all languages when smoothing each language's frequencies.
_SMOOTHING = 0.02

# In nats: the maximum n-gram penalty per word for a language, and the penalty for a script mismatch.
_MAX_EVIDENCE = 8.0
_EXCLUSION_PENALTY = 1e4

# Decoding batch size, measured as bytes of text times the number of languages.
_DECODING_CELLS = 1 << 25


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables mapping each code point to its folded form, letter flag and script id."""

    folding: np.ndarray
    letters: np.ndarray
    scripts: np.ndarray

    @classmethod
    def of_unicode(cls) -> "Alphabet":
        letters = character_mask(r"\p{L}")
        scripts = np.zeros(len(letters), np.uint8)
        for script_id, script in enumerate(SCRIPTS, 1):
            scripts[character_mask(rf"\p{{Script={script}}}")] = script_id
        return cls(folding_table(letters | character_mask(r"\p{M}")), letters, scripts)

    def scripts_of(self, words: Words) -> np.ndarray:
        return self.scripts[words.points[words.starts]]


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket log probabilities and a mask of allowed scripts, each with one column per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    candidates: np.ndarray
    alphabet: Alphabet


def fit_languages(docs: DataFrame, label_col: str = "lang") -> LanguageModel:
    """Fit a model from the n-gram and script counts of all texts with a non-null ``label_col``.

    Each task counts its own partition into a fixed number of counters per language, which Spark then sums. Languages
    with no words in any text are omitted from the model.
    """
    labelled_df = docs.select(
        col(label_col).cast("string").alias("lang"), "text"
    ).filter(col("lang").isNotNull())
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ModelError(f"{label_col} has more than {MAX_LANGUAGES} values")
    alphabet = Alphabet.of_unicode()
    counters = (
        labelled_df.mapInArrow(
            lambda batches: _count_ngrams(batches, alphabet),
            "lang string, counter bigint, seen bigint",
        )
        .groupBy("lang", "counter")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
    )
    languages = tuple(sorted(pc.unique(counters["lang"]).to_pylist()))
    counts = np.zeros((_NUM_COUNTERS, len(languages)))
    language_indices = pc.index_in(
        counters["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[counters["counter"].to_numpy(), language_indices] = counters[
        "seen"
    ].to_numpy()

    ngram_freqs, script_freqs = (
        part / part.sum(axis=0) for part in np.split(counts, [_NUM_BUCKETS])
    )
    pooled = (ngram_freqs.sum(axis=1, keepdims=True) + 1 / _NUM_BUCKETS) / (
        len(languages) + 1
    )
    uses_script = script_freqs >= _MIN_SCRIPT_FRACTION
    candidates = uses_script | ~uses_script.any(axis=1, keepdims=True)
    return LanguageModel(
        languages,
        np.log(ngram_freqs + _SMOOTHING * pooled, dtype=np.float32),
        candidates,
        alphabet,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add or replace three language columns based on the full ``text``. Rows map one-to-one without a shuffle.

    ``lang_spans`` lists the single-language spans as end-exclusive code point offsets. ``lang_pred`` is the language
    whose spans contain the most letters, with ties going to the first in code point order. ``score`` is the mean
    per-word probability of that language, weighted by letter count.

    Null texts and texts without letters get ``und`` with score 0 and no spans, as do all texts if the model has no
    languages. If no language uses a script, all languages remain candidates for it.
    """
    if not model.languages:
        default_result = struct(lit(UNDETERMINED), lit(0.0), array())
        return with_fields(docs, default_result.cast(f"struct<{RESULT_TYPE}>"))
    slice_bytes = _DECODING_CELLS // max(len(model.languages), 4)
    predict_udf = make_text_udf(
        lambda texts: _predict_languages(texts, model, switch_penalty),
        RESULT_TYPE,
        slice_bytes,
    )
    return with_fields(docs, predict_udf("text"))


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the best-path label for each row of ``scores``, where each label switch costs ``penalty``.

    Consecutive ``offsets`` delimit the sequences, which are decoded as a batch, longest first, one row per step.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    starts = offsets[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )

    # Score of the best path ending in each label, relative to the best path overall.
    relative_scores = np.empty_like(scores)
    prev_scores = np.zeros((len(starts), scores.shape[1]), scores.dtype)
    for step, count in enumerate(active_counts):
        rows = starts[:count] + step
        totals = prev_scores[:count] + scores.take(rows, axis=0)
        totals -= totals.max(axis=1, keepdims=True)
        relative_scores[rows], prev_scores = totals, np.maximum(totals, -penalty)

    labels = relative_scores.argmax(axis=1)
    for step in range(len(active_counts) - 1, 0, -1):
        rows = starts[: active_counts[step]] + step
        no_switch_rows = rows[relative_scores[rows - 1, labels[rows]] >= -penalty]
        labels[no_switch_rows - 1] = labels[no_switch_rows]
    return labels


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], alphabet: Alphabet
) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(lambda: np.zeros(_NUM_COUNTERS, np.int64))
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            counts = counts_by_language[language.as_py()]
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words = Words(texts, alphabet.folding)
                counts[_NUM_BUCKETS:] += np.bincount(
                    alphabet.scripts_of(words), minlength=_NUM_COUNTERS - _NUM_BUCKETS
                )
                for buckets in words.ngrams(_NGRAM_ORDERS, _BUCKET_BITS):
                    counts[1:_NUM_BUCKETS] += np.bincount(
                        buckets, minlength=_NUM_BUCKETS
                    )[1:]
    for language, counts in counts_by_language.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "counter": nonzero,
                "seen": counts[nonzero],
            }
        )


def _score_words(texts: Sequence[str], model: LanguageModel) -> tuple[np.ndarray, ...]:
    """Return the word count per text, followed by each word's start, end, letter count and per-language scores."""
    words = Words(texts, model.alphabet.folding)
    # Assign each n-gram to the word it ends in, or to the preceding word if it ends on a separator.
    position_scores = sum(
        model.log_probabilities.take(buckets, axis=0)
        for buckets in words.ngrams(_NGRAM_ORDERS, _BUCKET_BITS)
    )
    scores = np.add.reduceat(position_scores, words.starts) / len(_NGRAM_ORDERS)
    candidates = model.candidates[model.alphabet.scripts_of(words)]
    scores -= np.where(candidates, scores, -np.inf).max(axis=1, keepdims=True)
    scores = np.where(
        candidates, np.maximum(scores, -_MAX_EVIDENCE), -_EXCLUSION_PENALTY
    )

    letter_counts = np.add.reduceat(
        model.alphabet.letters.take(words.points), words.starts, dtype=np.int32
    )
    text_indices = offsets_to_row_indices(words.word_offsets)
    text_starts = words.text_offsets[text_indices] + 1
    has_letters = letter_counts > 0
    per_word = (
        words.starts - text_starts,
        words.ends - text_starts,
        letter_counts,
        scores,
    )
    return np.bincount(text_indices[has_letters], minlength=len(texts)), *(
        values[has_letters] for values in per_word
    )


def _predict_languages(
    texts: Sequence[str], model: LanguageModel, penalty: float
) -> pa.StructArray:
    scored_chunks = (
        _score_words(chunk, model)
        for chunk in iter_string_slices(
            texts, (1 << 20) // max(len(model.languages), 4)
        )
    )
    word_counts, starts, ends, letter_counts, scores = map(
        np.concatenate, zip(*scored_chunks)
    )
    offsets = lengths_to_offsets(word_counts)
    language_names = pa.array([*model.languages, UNDETERMINED])
    text_indices = offsets_to_row_indices(offsets)
    labels = viterbi_decode(scores, offsets, penalty)

    votes = np.zeros((len(texts), len(model.languages)), np.int32)
    np.add.at(votes.ravel(), text_indices * votes.shape[1] + labels, letter_counts)
    predictions = votes.argmax(axis=1)
    likelihoods = np.exp(scores)
    word_probs = likelihoods[
        np.arange(len(likelihoods)), predictions[text_indices]
    ] / likelihoods.sum(axis=1)

    first_words = np.flatnonzero(
        np.diff(text_indices * votes.shape[1] + labels, prepend=-1)
    )
    last_words = np.append(first_words, len(labels))[1:] - 1
    spans = as_structs(
        start=starts[first_words],
        end=ends[last_words],
        lang=language_names.take(labels[first_words]),
    )
    return as_structs(
        lang_pred=language_names.take(
            np.where(word_counts > 0, predictions, len(model.languages))
        ),
        score=np.bincount(text_indices, word_probs * letter_counts, len(texts))
        / np.maximum(votes.sum(axis=1), 1),
        lang_spans=as_lists(spans, np.searchsorted(first_words, offsets)),
    )
