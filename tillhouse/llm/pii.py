"""Weakly supervised PII detection using only built-in column functions.

Labelers vote on candidate spans, and Spark counts how often each vote pattern occurs in the corpus.
From that small table, expectation-maximisation estimates each labeler's reliability, and the resulting
soft labels train a logistic span classifier. The classifier is also a column expression, so texts are
never shuffled.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.pii_labelers import (
    BASE_KINDS,
    KINDS,
    LABELERS,
    SPAN_FEATURES,
    find_candidate_spans,
)
from tillhouse.llm.spans import let, replace_spans, prefix_scan
from tillhouse.llm.tasks import sanitize_text

# Prior on labeler reliability: its mean, and its strength as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20.0
# Prior log odds of a candidate on which every labeler abstains.
_PRIOR_KIND_WEIGHT = -1.0
_MAX_STEPS, _TOLERANCE = 200, 1e-7
_REGEX_CHECK_INDEX = list(LABELERS).index("regex_check")


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler reliabilities, and logistic regression weights for kinds, votes and span features."""

    reliabilities: dict[str, float]
    kind_weights: list[float]
    feature_weights: list[float]

    def log_odds(self, candidate: Column) -> Column:
        features = F.concat(candidate["votes"], candidate["traits"])
        terms = F.zip_with(
            features,
            F.lit(self.feature_weights),
            lambda feature, weight: feature * weight,
        )
        return F.aggregate(
            terms,
            F.lit(self.kind_weights)[candidate["kind"]],
            lambda acc, term: acc + term,
        )


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit on the unlabeled candidates of every distinct ``text``, falling back to the priors if there are none.

    Collects one row per (kind, votes, traits) pattern to the driver: under 35,000 regardless of corpus size.
    """
    candidates_df = docs.select(
        F.xxhash64(sanitize_text()).alias("text_hash"),
        F.inline(find_candidate_spans(sanitize_text())),
    )
    patterns = sorted(
        candidates_df.distinct().groupBy("kind", "votes", "traits").count().collect()
    )
    counts = np.array([row["count"] for row in patterns], float)
    one_hot_kinds = np.eye(len(KINDS))[[row["kind"] for row in patterns]]
    votes = np.array([row["votes"] for row in patterns], float).reshape(
        -1, len(LABELERS)
    )
    span_features = np.array([row["traits"] for row in patterns], float).reshape(
        -1, len(SPAN_FEATURES)
    )

    reliabilities, soft_labels = estimate_reliabilities(votes, counts)
    prior = np.concatenate(
        [
            np.full(len(KINDS), _PRIOR_KIND_WEIGHT),
            _logit(reliabilities),
            np.zeros(len(SPAN_FEATURES)),
        ]
    )
    # Log-scale the sample weights so that frequent patterns don't dominate the fit for rare kinds.
    weights = _fit_logistic(
        np.hstack([one_hot_kinds, votes, span_features]),
        soft_labels,
        np.log1p(counts),
        prior,
    ).tolist()
    reliability_by_labeler = dict(zip(LABELERS, reliabilities.tolist(), strict=True))
    return SpanClassifier(
        reliability_by_labeler, weights[: len(KINDS)], weights[len(KINDS) :]
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it votes, and each vote pattern's probability of being PII.

    Labelers are assumed to be conditionally independent given the true label and no worse than random.
    A pattern in which every labeler abstains is treated as non-PII.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_STEPS):
        pii_probs = _sigmoid(votes @ _logit(reliabilities))
        expected_correct = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        estimate = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(estimate, 0.5, 0.999)
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities, _sigmoid(votes @ _logit(reliabilities)) * votes.any(axis=1)


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``is_base`` of each PII span, sorted by start and kind.

    Base spans are the emails, IP addresses, card and phone numbers that pass validation, and are always
    included. The classifier adds spans of other kinds, unless a base span contains them. A null or
    empty text has no spans. All rows are kept, and an existing ``spans`` column is overwritten.
    """
    return docs.withColumn("spans", _detect_pii_spans(sanitize_text(), classifier))


def redact_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``. Overlapping spans share one.

    All rows and other columns are kept. Null texts and texts without spans are unchanged.
    """

    def build_placeholder(span: Column) -> Column:
        return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))

    def redact(text: Column) -> Column:
        return let(
            _detect_pii_spans(text, classifier),
            lambda spans: replace_spans(text, spans, build_placeholder),
        )

    return docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), let(sanitize_text(), redact))
    )


def _detect_pii_spans(text: Column, classifier: SpanClassifier) -> Column:
    kind_names = F.lit([kind.name for kind in KINDS])

    def is_base(span: Column) -> Column:
        return span["kind"] < len(BASE_KINDS)

    def is_pii(span: Column) -> Column:
        return F.when(is_base(span), span["votes"][_REGEX_CHECK_INDEX] >= 0).otherwise(
            classifier.log_odds(span) > 0
        )

    def drop_contained_spans(spans: Column) -> Column:
        base_ends = F.transform(
            spans, lambda span: F.when(is_base(span), span["end"]).otherwise(0)
        )
        return let(
            prefix_scan(base_ends, F.greatest),
            lambda max_base_ends: F.filter(
                spans, lambda span, i: is_base(span) | (span["end"] > max_base_ends[i])
            ),
        )

    def format_span(span: Column) -> Column:
        fields = {
            "kind": kind_names[span["kind"]],
            "start": span["start"],
            "end": span["end"],
            "is_base": is_base(span),
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    return F.transform(
        let(
            F.sort_array(F.filter(find_candidate_spans(text), is_pii)),
            drop_contained_spans,
        ),
        format_span,
    )


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit a weighted logistic regression on soft labels, with a unit Gaussian prior centred on ``prior``.

    Each step uses an upper bound on the Hessian of the loss, so it cannot overshoot.
    """
    inv_hessian_bound = np.linalg.inv(
        features.T * sample_weights @ features / 4 + np.eye(len(prior))
    )
    coefs = prior
    for _ in range(_MAX_STEPS):
        step = inv_hessian_bound @ (
            features.T @ (sample_weights * (_sigmoid(features @ coefs) - labels))
            + coefs
            - prior
        )
        coefs = coefs - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return coefs


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def _logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))
