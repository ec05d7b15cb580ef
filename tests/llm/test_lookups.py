from collections import Counter

import pytest

from tests.llm.corpus import table
from tillcast.llm import lookups
from tillcast.llm.lookups import (
    BROADCAST_ROWS_SETTING,
    join_lookup,
    split_by_bloom_filter,
)

ROWS = [(key, f"text {key}", "theirs") for key in (*range(200), 7, None, -(2**63))]
LOOKUP_ROWS = [
    (7, "one"),
    (7, "two"),
    (9, None),
    (None, "null"),
    (-(2**63), "least"),
    (1000, "absent"),
]


@pytest.fixture(params=["broadcast", "filtered", "shuffled"])
def any_plan(request, settings, monkeypatch):
    if request.param != "broadcast":
        settings({BROADCAST_ROWS_SETTING: -1})
    if request.param == "shuffled":
        monkeypatch.setattr(lookups, "MOST_FILTERED_ROWS", -1)


@pytest.mark.parametrize(
    "how, known",
    [
        ("inner", LOOKUP_ROWS),
        ("left", LOOKUP_ROWS),
        ("anti", LOOKUP_ROWS),
        ("left", []),
    ],
)
def test_join_lookup_matches_native_join_for_every_strategy(
    spark, any_plan, how, known
):
    df = table(spark, "key bigint, text string, _block string", ROWS)
    lookup_df = table(spark, "key bigint, note string", known)
    joined_df = join_lookup(df, lookup_df, "key", how)
    expected_df = df.join(lookup_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(200_000), spark.range(0, 200_000, 10), "id", 20_000
    )
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert 20_000 <= candidates_df.count() == 200_000 - unmatched_df.count() < 20_400
