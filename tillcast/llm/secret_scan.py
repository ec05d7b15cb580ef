"""Find and redact credentials using only built-in DataFrame functions.

Each rule's regex is compiled to a Boolean trigram query that selects candidate documents from an inverted index. The
regex itself runs only on those candidates. A rule without required trigrams runs on every document.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillcast.llm.frames import let, named_struct, prefix_scan, unique_column_name
from tillcast.llm.lookups import join_lookup
from tillcast.llm.trigram_index import posting_id, posting_lists, search
from tillcast.llm.trigram_queries import MATCH_ALL, trigram_query, trigrams_in


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. ``pattern`` is a Java regex that must not match the empty string.

    Its leftmost, non-overlapping matches are reported as secrets of this ``kind`` if capture group ``value_group`` has
    at least ``least_length`` characters. The reported span covers the whole match.
    """

    kind: str
    pattern: str
    value_group: int = 0
    least_length: int = 1


# Credential assignments, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        least_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Standard formats: PEM private keys, signed JWTs, bearer headers and passwords in URLs.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s/:@]+:[^\s/:@]+@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    index: DataFrame | None = None,
    name: str = "secrets",
) -> DataFrame:
    """Add or replace the column ``name`` with the ``kind``, ``start`` and ``end`` of every secret in the full ``text``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans are sorted by start, then by rule;
    spans from different rules may overlap. Each row is scanned independently and returned once, even if its ``doc_id``
    is null or duplicated. Null or empty text has no spans.

    ``index`` can supply precomputed ``posting_lists`` for ``docs``. Otherwise, only the lists the rules need are built.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and each a kind of its own")
    queries = {
        rule.kind: query
        for rule in rules
        if (query := trigram_query(rule.pattern)) != MATCH_ALL
    }
    join_key = unique_column_name(docs, "candidate")
    kinds_col = unique_column_name(docs, "possible")
    if queries:
        postings = (
            posting_lists(docs, set().union(*map(trigrams_in, queries.values())))
            if index is None
            else index
        )
        docs = join_lookup(
            docs.withColumn(join_key, posting_id()),
            search(postings, queries).toDF(join_key, kinds_col),
            join_key,
            "left",
        )

    matches = [
        _extract_matches(
            rule,
            rank,
            array_contains(kinds_col, rule.kind) if rule.kind in queries else lit(True),
        )
        for rank, rule in enumerate(rules)
    ]
    sorted_spans = sort_array(
        flatten(transform(array_compact(array(*matches)), _compute_match_spans))
    )
    spans = transform(
        sorted_spans,
        lambda span: named_struct(
            kind=span["kind"], start=span["start"], end=span["end"]
        ),
    )
    return docs.withColumn(name, spans).drop(join_key, kinds_col)


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each run of overlapping or adjacent secrets in ``text`` with ``mask``, preserving other text and nulls."""
    spans_col = unique_column_name(docs, "secrets")
    spans = col(spans_col)

    def apply_mask(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            sliced_chars = transform(sequence(start, stop - 1), lambda i: chars[i])
            return when(start < stop, array_join(sliced_chars, "")).otherwise("")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                (i == 0) | (span["start"] > prev_end),
                concat(slice_text(prev_end, span["start"]), lit(mask)),
            )

        suffix = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    running_max_end = prefix_scan(spans["end"], greatest)
    redacted = let(
        split("text", ""),
        lambda chars: let(
            running_max_end, lambda max_ends: apply_mask(chars, max_ends)
        ),
    )
    scanned = find_secrets(docs, rules, name=spans_col)
    return scanned.withColumn(
        "text", when(size(spans) > 0, redacted).otherwise(col("text"))
    ).drop(spans_col)


def _extract_matches(rule: Rule, rank: int, is_candidate: Column) -> Column:
    """Return a struct of a rule's matches, their captured values and the gaps before them, or null if none match."""
    text, pattern = col("text"), lit(rule.pattern)
    match_info = struct(
        lit(rank).alias("rank"),
        lit(rule.kind).alias("kind"),
        lit(rule.least_length).alias("least_length"),
        regexp_extract_all(text, pattern, 0).alias("matches"),
        regexp_extract_all(text, pattern, rule.value_group).alias("values"),
        split(text, pattern).alias("gaps"),
    )
    return when(is_candidate, when(text.rlike(rule.pattern), match_info))


def _compute_match_spans(found: Column) -> Column:
    """Return the spans of one rule's valid matches. End offsets are the cumulative sum of gap and match lengths."""

    def build_span(end: Column, i: Column) -> Column:
        start = end - length(found["matches"][i])
        meets_min_length = length(found["values"][i]) >= found["least_length"]
        return when(
            meets_min_length,
            named_struct(start=start, rank=found["rank"], end=end, kind=found["kind"]),
        )

    segment_lengths = transform(
        found["matches"], lambda match, i: length(found["gaps"][i]) + length(match)
    )
    return F.filter(
        transform(prefix_scan(segment_lengths, operator.add), build_span),
        lambda span: span.isNotNull(),
    )
