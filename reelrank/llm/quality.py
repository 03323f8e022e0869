"""Quality filtering by weak supervision.

Each rule votes good or bad, or abstains. Expectation-maximization (Dawid and Skene, 1979) estimates
each rule's accuracy on good and bad documents from the rules' agreement, without labels. Documents
are then scored by their posterior probability of being good, so one unreliable rule cannot reject them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, try_divide, when, xxhash64

from reelrank.llm.frames import annotate, checkpoint_and_clean_shuffles
from reelrank.llm.kernels.signals import COUNT_COLUMNS, count_signals

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# The model is fitted on one row per vote pattern, of which there are at most 3 ** MAX_RULES.
MAX_RULES = 12
EM_STEPS = 200

# Priors and their pseudo-count: most documents are good, and a rule passes nearly all good ones but
# detects only one kind of defect. They prevent label switching, even in a corpus with no bad documents.
PRIOR_DOCUMENTS = 20
PRIOR_GOOD_FRACTION = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.97
PRIOR_ACCURACY_ON_BAD = 0.4

# Every rule detects some bad documents and none detects all. Without these bounds, the most common
# defect would define the bad class, and documents with rarer defects would be classified as good.
ACCURACY_ON_BAD_LIMITS = (0.2, 0.9)


class QualityRule(NamedTuple):
    """Labelling function on a ratio of counts: votes good up to ``good``, bad beyond ``bad``, else abstains."""

    name: str
    count: str
    per: str
    good: float
    bad: float

    def vote(self) -> Column:
        sign = 1 if self.good < self.bad else -1
        ratio = sign * try_divide(self.count, self.per)
        return (
            when(ratio <= sign * self.good, GOOD)
            .when(ratio > sign * self.bad, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", good=0.02, bad=0.1),
    QualityRule("long_words", "word_chars", "n_words", good=7, bad=10),
    QualityRule("few_letters", "n_letters", "word_chars", good=0.9, bad=0.7),
    QualityRule("non_words", "n_letter_words", "n_words", good=0.9, bad=0.75),
    QualityRule("capitals", "n_capitals", "n_letters", good=0.1, bad=0.4),
    QualityRule("exclamations", "n_exclamations", "n_words", good=0.03, bad=0.2),
    QualityRule("one_word", "n_top_word", "n_words", good=0.12, bad=0.25),
    QualityRule("repeated_words", "n_repeat_words", "n_words", good=0.15, bad=0.45),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", good=0.1, bad=0.4),
    QualityRule("unfinished_lines", "n_finished_lines", "n_lines", good=0.8, bad=0.3),
)


class LabelModel(NamedTuple):
    """The estimated fraction of good documents, and each rule's accuracy per class."""

    rules: Sequence[QualityRule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good, and each rule's log-likelihood ratios for good and bad votes."""
        good_accuracy = self.accuracy_on_good
        bad_accuracy = self.accuracy_on_bad
        prior = float(np.log(self.good_share / (1 - self.good_share)))
        return (
            prior,
            np.log(good_accuracy / (1 - bad_accuracy)),
            np.log((1 - good_accuracy) / bad_accuracy),
        )

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its quality signals."""
        logit, good_weights, bad_weights = self.log_odds()
        for rule, good_weight, bad_weight in zip(
            self.rules, good_weights.tolist(), bad_weights.tolist()
        ):
            logit += lit([bad_weight, 0.0, good_weight])[rule.vote() - BAD]
        return 1 / (1 + exp(-lit(logit)))


def add_quality_signals(docs: DataFrame) -> DataFrame:
    """Add or replace the count columns used by the rules. All are 0 for a null or empty text."""
    return annotate(
        docs, count_signals, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )


def fit_label_model(
    signals: DataFrame, rules: Sequence[QualityRule] = RULES
) -> LabelModel:
    """Estimate the accuracies of the rules from their votes on all rows."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules are supported")
    patterns = signals.groupBy(_rule_votes(rules).alias("votes")).count().collect()
    patterns.sort()
    votes = np.array([row["votes"] for row in patterns]).reshape(
        len(patterns), len(rules)
    )
    return expectation_maximization(
        rules, votes, np.array([row["count"] for row in patterns])
    )


def expectation_maximization(
    rules: Sequence[QualityRule], votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit the maximum a posteriori model to vote patterns, one per row, with frequencies ``counts``.

    EM is initialized by labelling a document as bad if at least two rules vote bad.
    """

    def estimate_rate(
        successes: np.ndarray, trials: np.ndarray, prior_rate: float
    ) -> np.ndarray:
        return (successes + PRIOR_DOCUMENTS * prior_rate) / (trials + PRIOR_DOCUMENTS)

    voted_good = votes == GOOD
    voted_bad = votes == BAD
    has_vote = votes != ABSTAIN
    n_bad = counts * (voted_bad.sum(axis=1) > 1)
    n_good = counts - n_bad
    for _ in range(EM_STEPS):
        model = LabelModel(
            rules,
            estimate_rate(
                n_good.sum(), n_good.sum() + n_bad.sum(), PRIOR_GOOD_FRACTION
            ),
            estimate_rate(
                n_good @ voted_good, n_good @ has_vote, PRIOR_ACCURACY_ON_GOOD
            ),
            estimate_rate(
                n_bad @ voted_bad, n_bad @ has_vote, PRIOR_ACCURACY_ON_BAD
            ).clip(*ACCURACY_ON_BAD_LIMITS),
        )
        prior, good_weights, bad_weights = model.log_odds()
        n_good = counts / (
            1 + np.exp(-(prior + voted_good @ good_weights + voted_bad @ bad_weights))
        )
        n_bad = counts - n_good
    return model


def score_quality(
    signals: DataFrame, rules: Sequence[QualityRule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Fit the label model, then add or replace ``votes``, ``quality``, ``base_failed`` and ``kept``.

    A text fails the base check if it has under 50 words or over half of them are repeated. Otherwise
    it is kept if ``quality``, its probability of being good, is at least ``min_quality``. All rows,
    including duplicates, are used in the fit and returned.
    """
    signals = checkpoint_and_clean_shuffles(signals)
    quality = fit_label_model(signals, rules).probability()
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    scored = signals.withColumns(
        {"votes": _rule_votes(rules), "quality": quality, "base_failed": base_failed}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_quality)
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` keeps, unchanged. Null and empty texts are dropped."""
    signals = add_quality_signals(
        docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    ).drop("text")
    rejected = (
        score_quality(signals, rules, min_quality)
        .filter(~col("kept"))
        .select("doc_id", "text_hash")
    )
    same_id = docs["doc_id"].eqNullSafe(rejected["doc_id"])
    return docs.join(
        rejected,
        same_id & (xxhash64(docs["text"]) == rejected["text_hash"]),
        "left_anti",
    )


def _rule_votes(rules: Sequence[QualityRule]) -> Column:
    return array(*(rule.vote() for rule in rules))
