"""Weakly supervised PII detection and redaction using only built-in Spark functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. Spark
counts each combination of votes across the corpus. From that table, whose size is independent of
the corpus size, expectation-maximization estimates each labeler's reliability. The resulting
soft labels train a logistic span classifier, which is applied as a column expression.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    concat,
    element_at,
    flatten,
    greatest,
    inline_outer,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from batledger.llm.corpus import text_or_empty, with_text
from batledger.llm.expressions import between, let, running, sigmoid
from batledger.llm.label_model import fit_label_model
from batledger.llm.logistic import fit_logistic
from batledger.llm.pii_labelers import KINDS, LABELERS, FEATURE_PATTERNS, PiiKind

BASE_KINDS = [kind.name for kind in KINDS if kind.base]

_CONTEXT_CHARS = 32

# Indicator features for the classifier: each tests whether a field equals a given value.
_FEATURES = [
    *(("kind", kind.name) for kind in KINDS),
    *((labeler, vote) for labeler in LABELERS for vote in (1, -1)),
    *((feature, True) for feature in FEATURE_PATTERNS),
]


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler reliabilities and the span classifier trained on their votes."""

    reliabilities: dict[str, float]
    intercept: float
    weights: dict[tuple[str, object], float]

    def score(self, features: Column) -> Column:
        """Return the probability that a span with these features is PII."""
        terms = (
            when(features[field] == value, weight).otherwise(0.0)
            for (field, value), weight in self.weights.items()
        )
        return sigmoid(sum(terms, lit(self.intercept)))


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit the model on all candidate spans in a single scan of the documents.

    Spans on which every labeler abstains are ignored. If none remain, the model accepts no spans.
    """
    span_features = transform(_find_candidate_spans(text_or_empty()), _span_features)
    # An outer explode stops Spark from searching each text again to filter out empty arrays.
    counts_df = (
        docs.select(inline_outer(span_features))
        .groupBy("kind", *LABELERS, *FEATURE_PATTERNS)
        .count()
    )
    rows = sorted(
        row for row in counts_df.collect() if any(row[name] for name in LABELERS)
    )

    votes = np.array([[row[name] for name in LABELERS] for row in rows], int)
    features = np.array(
        [[row[field] == value for field, value in _FEATURES] for row in rows], bool
    )
    votes = votes.reshape(-1, len(LABELERS))
    features = features.reshape(-1, len(_FEATURES))
    counts = np.array([row["count"] for row in rows], float)
    label_model = fit_label_model(votes, features[:, : len(KINDS)], counts)
    intercept, weights = fit_logistic(features, label_model.chances, counts, ridge=0.02)
    return SpanModel(
        dict(zip(LABELERS, label_model.reliabilities.tolist())),
        intercept,
        dict(zip(_FEATURES, weights.tolist())),
    )


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return `doc_id` and the PII `spans` in the full text of each row, without a shuffle.

    Each span has `kind`, `start` and `end` (code points, end exclusive), `byte_start`, `byte_end`
    and the classifier's `score`. Spans are sorted by kind, in `KINDS` order, and then by start.
    Spans of different kinds may overlap.

    Matches of the `BASE_KINDS` are leftmost and do not overlap within a kind. They are reported if
    and only if they pass validation: IP octets up to 255, 16 to 19 card digits that pass the Luhn
    check, 8 to 15 phone digits. Other kinds are reported if their score is above 0.5.

    Null or empty texts have no spans. Null ids and duplicate rows are processed normally, other
    columns are ignored, and empty input gives an empty result.
    """
    return docs.select(
        "doc_id", _detect_pii_spans(text_or_empty(), model).alias("spans")
    )


def redact_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span found by `detect_pii` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans produce only the first span's placeholder. Null texts stay null, `n_chars` is
    updated and all other columns pass through. Requires no shuffle.
    """
    text = text_or_empty()
    spans = transform(
        _detect_pii_spans(text, model),
        lambda span: struct(
            *(span[f].alias(f) for f in ("byte_start", "byte_end", "kind"))
        ),
    )
    redacted = let(
        sort_array(spans),
        lambda sorted_spans: let(
            text.cast("binary"), lambda data: _replaced(data, sorted_spans)
        ),
    )
    return with_text(docs, redacted)


def _replaced(data: Column, spans: Column) -> Column:
    def build_redacted_text(max_ends: Column) -> Column:
        def redact_span(span: Column, i: Column) -> Column:
            gap = between(data, max_ends[i], span["byte_start"]).cast("string")
            fragment = concat(gap, lit("["), upper(span["kind"]), lit("]"))
            return when(span["byte_start"] >= max_ends[i], fragment)

        trailing_text = between(data, element_at(max_ends, -1), length(data)).cast(
            "string"
        )
        return concat(array_join(transform(spans, redact_span), ""), trailing_text)

    return let(
        running(array_prepend(spans["byte_end"], 0), greatest), build_redacted_text
    )


def _detect_pii_spans(text: Column, model: SpanModel) -> Column:
    def classify_span(span: Column) -> Column:
        def apply_model(features: Column) -> Column:
            def keep_if_pii(score: Column) -> Column:
                is_base = span["kind"].isin(BASE_KINDS)
                is_pii = when(is_base, features["format_check"] == 1).otherwise(
                    score > 0.5
                )
                field_names = ("kind", "start", "end", "byte_start", "byte_end")
                fields = (span[field].alias(field) for field in field_names)
                return when(is_pii, struct(*fields, score.alias("score")))

            return let(model.score(features), keep_if_pii)

        return let(_span_features(span), apply_model)

    return array_compact(transform(_find_candidate_spans(text), classify_span))


def _span_features(span: Column) -> Column:
    """Build a struct of the span's kind, labeler votes and regex features."""

    def apply_labeler(labeler: Callable[[PiiKind, Column], Column | None]) -> Column:
        votes_by_kind = {kind.name: labeler(kind, span) for kind in KINDS}
        cases = (
            when(span["kind"] == name, vote)
            for name, vote in votes_by_kind.items()
            if vote is not None
        )
        return coalesce(*cases, lit(0))

    return struct(
        span["kind"].alias("kind"),
        *(apply_labeler(labeler).alias(name) for name, labeler in LABELERS.items()),
        *(
            span[field].rlike(pattern).alias(name)
            for name, (field, pattern) in FEATURE_PATTERNS.items()
        ),
    )


def _find_candidate_spans(text: Column) -> Column:
    """Return the spans matching any PII pattern, with their values and surrounding context."""
    prefilters = sorted({kind.needs for kind in KINDS if kind.needs})

    def find_matches(kind: PiiKind, prefilter_hits: Column) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = split(text, kind.pattern).alias("gaps")
            match_struct = struct(
                lit(kind.name).alias("kind"), values.alias("values"), gaps
            )
            return when(size(values) > 0, match_struct)

        kind_matches = let(regexp_extract_all(text, lit(kind.pattern), 0), with_gaps)
        return (
            when(prefilter_hits[prefilters.index(kind.needs)], kind_matches)
            if kind.needs
            else kind_matches
        )

    matches = let(
        array(*(text.rlike(pattern) for pattern in prefilters)),
        lambda prefilter_hits: array(
            *(find_matches(kind, prefilter_hits) for kind in KINDS)
        ),
    )
    return flatten(transform(array_compact(matches), _add_match_offsets))


def _add_match_offsets(matches: Column) -> Column:
    """Compute offsets for one kind's matches from the cumulative lengths of gaps and values."""
    values, gaps = matches["values"], matches["gaps"]

    def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
        return running(
            transform(values, lambda value, i: length_fn(gaps[i]) + length_fn(value)),
            add,
        )

    def build_span(end: Column, i: Column) -> Column:
        return struct(
            matches["kind"].alias("kind"),
            (end[0] - length(values[i])).alias("start"),
            end[0].alias("end"),
            (end[1] - octet_length(values[i])).alias("byte_start"),
            end[1].alias("byte_end"),
            values[i].alias("value"),
            right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
            left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
        )

    end_offsets = zip_with(
        compute_end_offsets(length),
        compute_end_offsets(octet_length),
        lambda a, b: array(a, b),
    )
    return transform(end_offsets, build_span)
