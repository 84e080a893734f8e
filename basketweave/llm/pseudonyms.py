"""Format-preserving PII pseudonymization using only built-in Spark SQL functions.

Every valid value goes through a keyed Feistel network that permutes all values of its PII type. As
a result, pseudonyms are themselves valid, equal values get the same pseudonym in every document
without a lookup table, and distinct values never collide.

Numbers are often adjacent, as in ``12/2027 4111 1111 1111 1111``, so no single regex can find
their boundaries. Instead, the text is split into *segments* at every possible match start, and all
candidates from there to any possible end are validated. Only then is a *parse* selected: the
non-overlapping valid matches that cover the most alphanumeric characters.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    inline,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from basketweave.llm.feistel import SYMBOL_PATTERN, FeistelCipher, matches
from basketweave.llm.frames import bind
from basketweave.llm.personal_data import PII_TYPES, PiiType

# Every candidate contains one of these, so most texts can skip the full search.
_PREFILTER_PATTERN = "[0-9@=]|AKIA"
# A match can't be part of a longer word or dotted number, but a time may follow a date.
BEFORE = r"(?<![0-9A-Za-z])(?<!\d\.)"
AFTER = r"(?:(?=T\d\d:)|(?![0-9A-Za-z]|\.\d))"
_MATCH_START_PATTERN = f"{BEFORE}(?=(?:{'|'.join(pii_type.pattern for pii_type in PII_TYPES.values())}){AFTER})"
# Captures enough text for all candidates at a start position. Only these two types can be long.
_MATCH_HEAD_PATTERN = f"{_MATCH_START_PATTERN}(?=((?:{PII_TYPES['email'].pattern}|{PII_TYPES['credential'].pattern})?(?s:.{{0,60}})))"
# Each span holds its segment count, matched value, PII type and the remainder of its last segment.
_SPANS_SCHEMA = "array<struct<span: int, value: string, kind: string, rest: string>>"


def pseudonymize_text(text: Column, secret: str, inverse: bool = False) -> Column:
    """Return a struct of the pseudonymized ``text`` and the PII types replaced (``kinds``).

    Candidates with invalid check digits or the wrong length for their country are left unchanged,
    as are invalid dates and dates outside 1900 to 2099. ``inverse`` restores the original values,
    unless a pseudonym happens to form a higher-scoring match with adjacent digits.

    The key derived from ``secret`` appears as a literal in the query plan, so treat plans and
    event logs as being as sensitive as the secret.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    cipher = FeistelCipher(hashlib.sha256(secret.encode()).hexdigest(), inverse)

    def rewrite_span(span: Column) -> Column:
        pseudonyms = (
            when(span["kind"] == name, pii_type.pseudonym(span["value"], cipher))
            for name, pii_type in PII_TYPES.items()
        )
        return concat_ws("", coalesce(*pseudonyms), span["rest"])

    def build_result(spans: Column) -> Column:
        kinds = array_compact(spans["kind"])
        new_text = substr(concat_ws("", transform(spans, rewrite_span)), lit(2))
        output_text = when(size(kinds) > 0, new_text).otherwise(text)
        return struct(output_text.alias("text"), kinds.alias("kinds"))

    # Prepend a space so that no candidate starts in the first segment.
    parsed = bind(concat(lit(" "), text), _parse_spans)
    return bind(
        when(text.rlike(_PREFILTER_PATTERN), parsed).otherwise(array()), build_result
    )


def pseudonymize(docs: DataFrame, secret: str, inverse: bool = False) -> DataFrame:
    """Pseudonymize the ``text`` column without a shuffle, preserving all rows and columns.

    Rows are processed independently and never truncated, so duplicate rows and null ids need no
    special handling. Empty input gives empty output. Null texts and texts without PII are returned
    unchanged.
    """
    return docs.withColumn(
        "text", pseudonymize_text(col("text"), secret, inverse)["text"]
    )


def pseudonym_report(docs: DataFrame, secret: str) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymized ``text``, ``n_replaced`` and PII ``kinds``."""
    # The generator prevents the optimizer from recomputing the struct for each of its fields.
    report = docs.select(
        "doc_id", inline(array(pseudonymize_text(col("text"), secret)))
    )
    kinds = array_join(sort_array(array_distinct("kinds")), ",")
    n_replaced = size("kinds").cast("bigint")
    return report.select(
        "doc_id", "text", n_replaced.alias("n_replaced"), kinds.alias("kinds")
    )


def _parse_spans(text: Column) -> Column:
    """Parse text into spans, resolving each group of overlapping matches independently."""

    def resolve_overlaps(choices: Column) -> Column:
        def crossed_boundaries(spans: Column, i: Column) -> Column:
            max_span = array_max(spans["span"])
            return F.slice(sequence(i + 1, i + max_span), 1, max_span - 1)

        def resolve_groups(splits: Column) -> Column:
            def resolve_group(start: Column, i: Column) -> Column:
                return bind(
                    F.slice(choices, start + 1, splits[i + 1] - start),
                    _select_best_spans,
                )

            return flatten(
                transform(F.slice(splits, 1, size(splits) - 1), resolve_group)
            )

        crossed = flatten(transform(choices, crossed_boundaries))
        return bind(
            array_except(sequence(lit(0), size(choices)), crossed), resolve_groups
        )

    return bind(
        bind(
            split(text, _MATCH_START_PATTERN),
            lambda segments: _candidate_spans(text, segments),
        ),
        resolve_overlaps,
    )


def _candidate_spans(text: Column, segments: Column) -> Column:
    """Return the candidate spans starting at each segment: its plain text and any valid matches."""

    def build_spans(head: Column, i: Column) -> Column:
        def to_span(match: Column) -> Column:
            length = F.length(match["value"])
            initial = struct(
                lit(0).alias("span"), length.alias("left"), head.alias("rest")
            )

            def finish(acc: Column) -> Column:
                return struct(acc["span"], match["value"], match["kind"], acc["rest"])

            return aggregate(
                F.slice(segments, i + 1, length), initial, _consume_segment, finish
            )

        values = concat(
            *(
                _valid_prefix_matches(head, name, pii_type)
                for name, pii_type in PII_TYPES.items()
            )
        )
        plain = array(struct(lit(1), lit(""), lit(None), segments[i]))
        return concat(
            plain.cast(_SPANS_SCHEMA), transform(values, to_span).cast(_SPANS_SCHEMA)
        )

    heads = when(
        size(segments) > 1, regexp_extract_all(text, lit(_MATCH_HEAD_PATTERN), 1)
    )
    return transform(array_prepend(heads.otherwise(array()), ""), build_spans)


def _consume_segment(state: Column, segment: Column) -> Column:
    """Extend the span by one segment if the match still has characters ``left``."""
    n_segments = state["span"] + 1
    remaining = state["left"] - F.length(segment)
    rest = substr(segment, state["left"] + 1)
    next_state = struct(
        n_segments.alias("span"), remaining.alias("left"), rest.alias("rest")
    )
    return when(state["left"] > 0, next_state).otherwise(state)


def _valid_prefix_matches(head: Column, name: str, pii_type: PiiType) -> Column:
    """Return the ``value`` and ``kind`` of each valid match at the start of ``head``."""

    def expand_prefixes(longest_match: Column) -> Column:
        def group_prefix(length: Column) -> Column:
            ends_group = substr(longest_match, length + 1, lit(1)).isin("", " ", "-")
            return when(ends_group, left(longest_match, length))

        prefixes = transform(sequence(lit(1), F.length(longest_match)), group_prefix)
        return F.filter(
            prefixes, lambda prefix: prefix.rlike(f"^(?:{pii_type.pattern})$")
        )

    candidates = matches(head, f"^(?:{pii_type.pattern}){AFTER}")
    if pii_type.open_ended:
        candidates = flatten(transform(candidates, expand_prefixes))
    return transform(
        F.filter(candidates, pii_type.is_valid),
        lambda value: struct(value.alias("value"), lit(name).alias("kind")),
    )


def _select_best_spans(choices: Column) -> Column:
    """Select the best parse of a group of segments using backward dynamic programming.

    Ties in coverage are broken by more matches, then by fewer matches that start like a year, and
    then by the earlier and longer first match.
    """

    def find_best_parse(max_span: Column) -> Column:
        def prepend_segment(suffix_parses: Column, spans: Column) -> Column:
            def build_parse(span: Column) -> Column:
                value = span["value"]
                suffix = suffix_parses[span["span"] - 1]
                bonus = (
                    when(value == "", 0).when(value.rlike(r"^20\d\d "), 1).otherwise(2)
                )
                score = (
                    suffix["score"]
                    + 16 * regexp_count(value, lit(SYMBOL_PATTERN))
                    + bonus
                )
                selected_spans = concat(array(span), suffix["pieces"])
                return struct(score.alias("score"), selected_spans.alias("pieces"))

            best_parse = array(array_max(transform(spans, build_parse)))
            return F.slice(concat(best_parse, suffix_parses), 1, max_span)

        empty_parse = array(struct(lit(0), array()))
        initial = empty_parse.cast(
            f"array<struct<score: bigint, pieces: {_SPANS_SCHEMA}>>"
        )
        return aggregate(reverse(choices), initial, prepend_segment)[0]["pieces"]

    return bind(array_max(flatten(choices)["span"]), find_best_parse)
