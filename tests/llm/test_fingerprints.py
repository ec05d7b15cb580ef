import random
from os.path import commonprefix

from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table
from tillcast.llm.fingerprints import (
    BASES,
    MODULI,
    PrefixHashes,
    common_extension,
    compare_versions,
    fingerprint,
    spans_equal,
)


def test_fingerprints_match_polynomial_hash_at_any_batch_offset():
    def compute_reference_hash(text: str) -> str:
        hashes = [
            sum((ord(char) + 1) * pow(b, i, m) for i, char in enumerate(text)) % m
            for b, m in zip(BASES, MODULI)
        ]
        return "".join(f"{value:08x}" for value in hashes)

    texts = ["a", "", "a\0", "\U0010ffff" * 5_000, prose(0, 900), "a", "x" * 2_048]
    assert PrefixHashes(texts).fingerprints().to_pylist() == [
        compute_reference_hash(text) for text in texts
    ]


def test_span_queries_match_string_comparisons(spark):
    rng = random.Random(0)
    texts = [None, "", *["".join(rng.choices("a😀", [20, 1], k=40)) for _ in range(5)]]
    offsets = [None, -1, 0, 0, 1, 7, 20, 40, 41, 2**63 - 1]
    cases = [
        tuple(rng.choice(pool) for pool in (texts, offsets, texts, offsets, offsets))
        for _ in range(500)
    ]
    df = table(spark, "one string, i bigint, other string, j bigint, n bigint", cases)
    span_cols = [col(name) for name in ("one", "i", "other", "j")]
    result_df = df.select(
        "*", common_extension(*span_cols), spans_equal(*span_cols, col("n"))
    )
    for left, i, right, j, n, extension, is_equal in result_df.fillna("").collect():
        in_bounds = (
            i is not None
            and j is not None
            and 0 <= i <= len(left)
            and 0 <= j <= len(right)
        )
        assert extension == (
            len(commonprefix([left[i:], right[j:]])) if in_bounds else 0
        )
        assert is_equal == (in_bounds and n is not None and 0 <= n <= extension)


def test_compare_versions_measures_common_prefix_and_suffix(spark):
    long_text = prose(0, 100_000)
    cases = [
        ("abcdef", "abXdef", 2, 3, 5 / 6),
        ("aaaa", "aa", 2, 0, 0.5),
        ("same", "same", 4, 0, 1.0),
        (None, "", 0, 0, 1.0),
        ("abc", None, 0, 0, 0.0),
        (
            long_text,
            long_text[:300_000] + "#" + long_text[300_001:],
            300_000,
            len(long_text) - 300_001,
            (len(long_text) - 1) / len(long_text),
        ),
    ]
    df = table(
        spark,
        "text string, new string, prefix bigint, suffix bigint, likeness double",
        cases,
    )
    for row in compare_versions(df, "text", ["new"]).collect():
        assert (row.new_prefix, row.new_suffix, row.new_likeness) == (
            row.prefix,
            row.suffix,
            row.likeness,
        )
        assert (row.fingerprint == row.new_fingerprint) == (row.likeness == 1)


def test_fingerprints_do_not_collide_on_edge_cases(odd_docs, no_docs):
    rows = (
        compare_versions(odd_docs, "text", ["lang"])
        .withColumn("alone", fingerprint("text"))
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) and all(
        row.alone == row.fingerprint for row in rows
    )
    assert len({row.fingerprint for row in rows}) == len(
        {text or "" for text in EDGE_CASE_TEXTS}
    )
    assert compare_versions(no_docs, "text", ["lang"]).collect() == []


def test_invalid_utf8_bytes_hash_as_replacement_characters(spark):
    # Deliberately invalid UTF-8.
    malformed = lit(b"a\xffb").cast("string")
    assert (
        len(
            set(
                spark.range(1)
                .select(fingerprint(malformed), fingerprint(lit("a\ufffdb")))
                .first()
            )
        )
        == 1
    )
