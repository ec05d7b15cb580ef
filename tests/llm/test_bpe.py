import hashlib
import random
import struct

import pytest
import tiktoken
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tillcast.llm.bpe import DEFAULT_PATTERN, Vocabulary, decode, encode, tokenize
from tillcast.llm.queries import read_corpus_table, token_digests

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file()


@pytest.fixture(scope="module")
def expected(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=DEFAULT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@trials(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.text("aab .'s\n\t0é日😀\0\x1c\x85\xa0 ", max_size=60), min_size=1, max_size=6
    )
)
def test_encoding_matches_tiktoken_on_random_texts(vocabulary, expected, texts):
    ids = vocabulary.encode(texts)
    assert ids.to_pylist() == [expected(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_across_code_points(vocabulary, expected):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"{character}'s {character}0" for character in characters]
    actual = vocabulary.encode(texts).to_pylist()
    assert [
        hex(ord(text[0])) for text, ids in zip(texts, actual) if ids != expected(text)
    ] == []


def test_long_pretokens_and_merge_ties_match_tiktoken(vocabulary, expected):
    random_text = "".join(random.Random(0).choices("etaoinsh", k=30_000))
    texts = [
        *["a" * length for length in (2, 3, 255, 256, 257, 512, 20_001)],
        random_text,
        " " * 999 + "x",
        "<|endoftext|>",
    ]
    assert vocabulary.encode(texts).to_pylist() == [expected(text) for text in texts]


def test_prefers_whole_token_match_then_leftmost_lowest_rank_pair():
    small_vocabulary = Vocabulary([*BYTE_TOKENS, b"aa", b"bc", b"ab", b"xyz"], r"\S+")
    assert small_vocabulary.encode(["aaa", "abc", "xyz", "xyzz"]).to_pylist() == [
        [256, 97],
        [97, 257],
        [259],
        list(b"xyzz"),
    ]
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary(BYTE_TOKENS[1:])


def test_column_encoding_round_trips_edge_cases(spark, vocabulary, odd_docs, no_docs):
    rows = odd_docs.select(
        "text", decode(encode("text", vocabulary), vocabulary)
    ).collect()
    assert [bytes(decoded).decode() == (text or "") for text, decoded in rows] == [
        True
    ] * len(EDGE_CASE_TEXTS)
    assert (
        table(spark, "ids array<int>", [(None,)])
        .select(decode("ids", vocabulary))
        .first()[0]
        == b""
    )
    assert {
        row.n_tokens for row in tokenize(odd_docs, vocabulary).collect() if not row.text
    } == {0}
    assert tokenize(no_docs, vocabulary).collect() == []


def test_token_digests_hashes_ids_and_decoded_bytes(spark, sample_dir, expected):
    def compute_digests(doc_id, text):
        ids = expected(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(map(tuple, token_digests(spark, sample_dir).collect())) == sorted(
        compute_digests(*row) for row in rows
    )
