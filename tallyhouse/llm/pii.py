"""PII detection and masking using weak supervision, with all text processed in the JVM.

Regexes extract candidate spans and labelers vote on them. Spark counts the vote patterns across
the corpus. From those counts, expectation-maximisation estimates each labeler's reliability, and
the inferred labels train a logistic classifier, which is applied as a column expression.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import text_or_empty
from tallyhouse.llm.expressions import let, prefix_sums
from tallyhouse.llm.pii_labelers import (
    CONTEXT_CHARACTERS,
    PII_KINDS,
    LABELERS,
    FEATURE_EXTRACTORS,
    Candidate,
    PiiKind,
)
from tallyhouse.llm.weak_supervision import (
    estimate_reliabilities,
    fit_logistic,
    log_odds,
)

# Log-odds threshold for accepting a span, so that near-tied votes leave the text unmasked.
_MIN_MARGIN = 0.5


@dataclass(frozen=True)
class SpanClassifier:
    """Labeler reliabilities and logistic weights (votes, extra features, bias) per PII kind."""

    reliabilities: dict[str, dict[str, float]]
    weights: dict[str, list[float]]

    def accepts(self, candidate: Column) -> Column:
        """Check whether a candidate is `certain`, or has a positive vote and a sufficient margin."""
        weights = F.array(*[F.lit(self.weights[kind.name]) for kind in PII_KINDS])[
            candidate.kind
        ]
        terms = F.zip_with(
            F.array_append(candidate.features, 1), weights, lambda x, w: x * w
        )
        margin = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        return candidate.certain | (
            _has_vote(candidate.features, 1) & (margin > _MIN_MARGIN)
        )


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier on the candidate spans in all `docs`.

    Each PII kind is fitted separately, since a labeler that is accurate for emails may be poor for
    names. For a kind without candidates, all labelers are weighted equally.
    """
    pattern_counts = (
        docs.select(F.inline(_extract_candidates()))
        .filter(_has_vote(F.col("features"), 1) | _has_vote(F.col("features"), -1))
        .groupBy("kind", "certain", "features")
        .count()
        .collect()  # At most one row per combination of kind, votes and extra features
    )
    reliabilities, weights = {}, {}
    for index, kind in enumerate(PII_KINDS):
        kind_rows = sorted(
            [p["count"], p.certain, *p.features, 1]
            for p in pattern_counts
            if p.kind == index
        )
        table = np.array(kind_rows, float).reshape(
            -1, len(LABELERS) + len(FEATURE_EXTRACTORS) + 3
        )
        counts = table[:, 0]
        certain = table[:, 1]
        features = table[:, 2:]
        kind_reliabilities, posteriors = estimate_reliabilities(
            features[:, : len(LABELERS)], counts, certain
        )
        prior = np.append(
            log_odds(kind_reliabilities), np.zeros(len(FEATURE_EXTRACTORS) + 1)
        )
        sample_weights = counts * np.abs(2 * posteriors - 1)
        reliabilities[kind.name] = dict(zip(LABELERS, kind_reliabilities.tolist()))
        weights[kind.name] = fit_logistic(
            features, posteriors > 0.5, sample_weights, prior
        ).tolist()
    return SpanClassifier(reliabilities, weights)


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add the detected PII as `spans` (`kind`, `start`, `end`, `certain`), ordered by kind and start.

    Offsets are zero-based code points, and the end is exclusive. Well-formed emails, IP addresses,
    card numbers and international phone numbers are `certain` and always included; the classifier
    decides on other candidates. Spans of different kinds may overlap. Null or empty text has no
    spans. Spans depend only on the text, so duplicate rows and null ids need no special handling.
    """
    kind_names = F.lit([kind.name for kind in PII_KINDS])

    def format_span(span: Column) -> Column:
        fields = [span[name].alias(name) for name in ("start", "end", "certain")]
        return F.struct(kind_names[span.kind].alias("kind"), *fields)

    return docs.withColumn(
        "spans",
        F.transform(F.filter(_extract_candidates(), classifier.accepts), format_span),
    )


def mask_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with its kind, e.g. `[EMAIL]`.

    Overlapping spans are merged into one mask, labelled with the first span's kind. Null text
    stays null, and all other columns are unchanged.
    """
    masks = F.lit([f"[{kind.name.upper()}]" for kind in PII_KINDS])

    def replace_spans(source: Column, boundaries: Column) -> Column:
        def slice_gap(end: Column, index: Column) -> Column:
            start = F.zeroifnull(F.get(boundaries, index - 1)["at"])
            return F.substring(source, start + 1, end - start).cast("string")

        def build_segment(boundary: Column, index: Column) -> Column:
            return F.when(
                boundary.opens,
                F.concat(slice_gap(boundary["at"], index), masks[boundary.kind]),
            )

        suffix = slice_gap(F.length(source), F.size(boundaries))
        return F.concat(
            F.array_join(F.transform(boundaries, build_segment), ""), suffix
        )

    def mask_text(spans: Column) -> Column:
        source = _valid_text().cast("binary")
        masked_text = let(
            source,
            lambda data: let(
                _cuts(spans), lambda boundaries: replace_spans(data, boundaries)
            ),
        )
        return F.when(F.size(spans) > 0, masked_text).otherwise(F.col("text"))

    return docs.withColumn(
        "text", let(F.filter(_extract_candidates(), classifier.accepts), mask_text)
    )


def _cuts(spans: Column) -> Column:
    """Merge overlapping spans and return sorted boundaries: byte offset `at`, start flag `opens`."""

    def to_events(span: Column) -> Column:
        def make_event(offset: Column, is_start: bool) -> Column:
            return F.struct(
                offset.alias("at"),
                F.lit(is_start).alias("opens"),
                span.kind.alias("kind"),
            )

        return F.array(
            make_event(span.byte_start, True), make_event(span.byte_end, False)
        )

    def drop_nested_events(events: Column) -> Column:
        depth_deltas = F.transform(
            events, lambda event: 2 * event.opens.cast("int") - 1
        )
        return let(
            prefix_sums(depth_deltas),
            lambda depth: F.filter(
                events, lambda event, i: depth[i] == event.opens.cast("int")
            ),
        )

    return let(
        F.array_sort(F.flatten(F.transform(spans, to_events))), drop_nested_events
    )


def _has_vote(features: Column, vote: int) -> Column:
    return F.array_contains(F.slice(features, 1, len(LABELERS)), vote)


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _extract_candidates() -> Column:
    """Extract candidates of all PII kinds from `text`, skipping regexes that cannot match."""

    def extract_all_kinds(text: Column, has_digit: Column) -> Column:
        def can_match(kind: PiiKind) -> Column:
            return text.contains(kind.needs) if kind.needs else has_digit

        candidates = [
            F.when(can_match(kind), _extract_candidates_of_kind(kind, text))
            for kind in PII_KINDS
        ]
        return F.flatten(F.array_compact(F.array(*candidates)))

    return let(
        _valid_text(),
        lambda text: let(
            text.rlike("[0-9]"), lambda has_digit: extract_all_kinds(text, has_digit)
        ),
    )


def _extract_candidates_of_kind(kind: PiiKind, text: Column) -> Column:
    """Return one PII kind's matches with their offsets and features, or null if there are none.

    Offsets are prefix sums of the match and gap lengths, and context is read from the gaps, so
    the cost per match is independent of the text length.
    """

    def build_candidates(matches: Column, gaps: Column) -> Column:
        def compute_ends(length_fn) -> Column:
            return prefix_sums(
                F.transform(matches, lambda v, i: length_fn(gaps[i]) + length_fn(v))
            )

        def build_candidate(end: Column, index: Column) -> Column:
            value = matches[index]
            before = F.right(gaps[index], F.lit(CONTEXT_CHARACTERS))
            candidate = Candidate(
                kind, value, before, F.left(gaps[index + 1], F.lit(1))
            )
            features = [
                feature_fn(candidate)
                for feature_fn in (LABELERS | FEATURE_EXTRACTORS).values()
            ]
            return F.struct(
                F.lit(PII_KINDS.index(kind)).alias("kind"),
                (end.characters - F.length(value)).alias("start"),
                end.characters.alias("end"),
                (end.bytes - F.octet_length(value)).alias("byte_start"),
                end.bytes.alias("byte_end"),
                (kind.is_valid(value) if kind.certain else F.lit(False)).alias(
                    "certain"
                ),
                F.array(*features).alias("features"),
            )

        def pair_offsets(char_offset: Column, byte_offset: Column) -> Column:
            return F.struct(char_offset.alias("characters"), byte_offset.alias("bytes"))

        return F.transform(
            F.zip_with(
                compute_ends(F.length), compute_ends(F.octet_length), pair_offsets
            ),
            build_candidate,
        )

    def build_if_matched(matches: Column) -> Column:
        gaps = F.split(text, kind.pattern)
        return F.when(
            F.size(matches) > 0, let(gaps, lambda gaps: build_candidates(matches, gaps))
        )

    return let(F.regexp_extract_all(text, F.lit(kind.pattern), 0), build_if_matched)
