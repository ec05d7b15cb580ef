"""Jobs that run the corpus operators with production settings on the tables in a data folder.

The folder contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet. Each job takes a Spark session
and the folder path, and returns one row per input row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from tillcast.llm.bpe import Vocabulary, tokenize
from tillcast.llm.embedding_dedup import near_duplicate_vectors
from tillcast.llm.labelled import in_fold
from tillcast.llm.language import fit_languages, identify_languages
from tillcast.llm.mixing import cycled_weights, plan_mix
from tillcast.llm.quality import QualityModel, fit_quality, score_quality
from tillcast.llm.secret_scan import BASE_RULES, find_secrets
from tillcast.llm.text_dedup import near_duplicate_classes
from tillcast.llm.toxicity import fit_toxicity, score_toxicity
from tillcast.llm.warc import read_records, write_archive
from tillcast.sources.folders import Folder, resolve_output_folder

# Minimum scores for classifying a document as good or as toxic.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def read_corpus_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet((Folder(spark, sf_dir) / f"{table_name}.parquet").path)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def archived_pages(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive in ``out_dir``, then read it back and return each record's metadata."""
    archive = resolve_output_folder(spark, out_dir, "archived_pages")
    write_archive(read_corpus_table(spark, sf_dir, "pages"), archive)
    records = read_records(archive, with_payload=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Fit the quality classifier on a data folder, holding out one fifth of the labels."""
    return fit_quality(
        read_corpus_table(spark, sf_dir, "documents"),
        _read_training_labels(spark, sf_dir),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the probability that each document is good, and whether its label was held out from training."""
    scored = score_quality(
        read_corpus_table(spark, sf_dir, "documents"), quality_model(spark, sf_dir)
    )
    return _apply_threshold(scored, QUALITY_THRESHOLD)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count, with round-robin source weights 1, 2, 3 and at most three repeats."""
    docs = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return plan_mix(docs, cycled_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the probability that each document is toxic, and whether its label was held out from training."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return _apply_threshold(
        score_toxicity(docs, fit_toxicity(docs, _read_training_labels(spark, sf_dir))),
        TOXICITY_THRESHOLD,
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's primary language and span count, using a model trained on two thirds of the documents."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    is_held_out = in_fold(1, 3)
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out)))
    span_count = size("lang_spans").alias("n_spans")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", span_count
    )


def token_digests(
    spark: SparkSession, sf_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and their decoded bytes."""
    tokenized = tokenize(
        read_corpus_table(spark, sf_dir, "documents"), Vocabulary.from_file(ranks_file)
    )
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at a cosine similarity of at least 0.95."""
    return near_duplicate_vectors(read_corpus_table(spark, sf_dir, "embeddings"))


def text_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a five-word shingle similarity of at least 0.8."""
    return near_duplicate_classes(read_corpus_table(spark, sf_dir, "documents"))


def _label_is_held_out() -> Column:
    return in_fold(0, 5)


def _read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "labels").filter(~_label_is_held_out())


def _apply_threshold(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _label_is_held_out().alias("held_out"), "score", predicted
    )
