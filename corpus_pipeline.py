"""Build a tokenized training mix from raw documents using the ``tillcast.llm`` operators.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages except the last
preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillcast.llm.bpe import Vocabulary, tokenize
from tillcast.llm.frames import unique_column_name
from tillcast.llm.mixing import cycled_weights, mix
from tillcast.llm.quality import score_quality
from tillcast.llm.queries import QUALITY_THRESHOLD, quality_model, read_corpus_table
from tillcast.llm.secret_scan import redact_secrets
from tillcast.llm.text_dedup import drop_near_duplicates
from tillcast.sources.folders import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labels in ``sf_dir``. Null or empty text scores the base rate."""
    score_col = unique_column_name(docs, "score")
    return (
        score_quality(docs, quality_model(spark, sf_dir), score_col)
        .filter(col(score_col) >= QUALITY_THRESHOLD)
        .drop(score_col)
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the lowest ``doc_id``. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. Rows with no secrets or null text are unchanged."""
    original_length_col = unique_column_name(docs, "length")
    redacted_df = redact_secrets(docs.withColumn(original_length_col, F.length("text")))
    if "n_chars" in docs.columns:
        length = F.length("text")
        redacted_df = redacted_df.withColumn(
            "n_chars",
            when(length != col(original_length_col), length).otherwise(col("n_chars")),
        )
    return redacted_df.drop(original_length_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, cycling source weights 1, 2, 3. Texts with no words are dropped."""
    shard_col = unique_column_name(docs, "mix_shard")
    return mix(docs, cycled_weights(docs), name=shard_col).drop(shard_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token IDs, a token count and round-trip digests. Null text yields no tokens."""
    return tokenize(docs, Vocabulary.from_file()).drop("text")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    _, last_stage = STAGES[-1]
    return last_stage(spark, docs, sf_dir)
