"""Document quality by weak supervision: rules vote, and no labels are needed to weigh the votes.

Each rule calls a document good or bad, or abstains. Expectation-maximisation estimates how each
rule behaves on good and on bad documents from the way the rules agree across the whole corpus
(Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates", 1979). A document is then
judged by its posterior probability of being good, so one unreliable rule cannot reject it.
"""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    count,
    exp,
    expr,
    get,
    lit,
    when,
    zip_with,
)

from stationload.functions.literals import constant
from stationload.llm.tasks import signals
from stationload.operators.lineage import materialize_with_metrics, stage

BAD, ABSTAIN, GOOD = -1, 0, 1
_log = logging.getLogger(__name__)
# The votes (bad, none, good) of a few imagined bad and good documents, which steady small corpora.
_PRIOR_VOTES = np.array([[1.0, 1.0, 0.1], [0.1, 1.0, 1.0]])


class Rule(NamedTuple):
    """SQL conditions on the columns of `text_signals`. If neither holds, the rule abstains."""

    name: str
    bad: str
    good: str | None = None


RULES = (
    Rule("length", "n_words < 20"),
    Rule("word_length", "word_chars NOT BETWEEN 2.5 * n_words AND 14 * n_words"),
    Rule("letters", "n_letters < 0.75 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule("letter_words", "n_letter_words < 0.8 * n_words"),
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("digits", "n_digits > 0.25 * word_chars"),
    Rule("capitals", "n_capitals > 0.4 * n_letters"),
    Rule("exclamations", "n_exclamations > 0.2 * n_words"),
    Rule(
        "sentences",
        bad="n_stops = 0 AND n_words > 80",
        good="n_words BETWEEN 4 * n_stops + 8 AND 40 * n_stops",
    ),
    Rule("vocabulary", "n_distinct_words < 0.5 * pow(n_words, 0.75)"),
    Rule("stutter", "n_stutters > 0.2 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_passages", "n_repeat_words > 0.5 * n_words"),
)


class LabelModel(NamedTuple):
    """The estimated share of good documents, and how the rules vote on each kind of document."""

    good_share: float
    chances: (
        np.ndarray
    )  # By kind of document (bad, good), rule and vote (bad, none, good).
    converged: bool = False

    def accuracies(self) -> np.ndarray:
        """For each rule, the estimated share of its votes that are right."""
        bad = self.chances[0] * (1 - self.good_share)
        good = self.chances[1] * self.good_share
        right = bad[:, 0] + good[:, 2]
        wrong = bad[:, 2] + good[:, 0]
        return right / (right + wrong)

    def log_odds(self) -> tuple[float, np.ndarray]:
        """The log-odds of being good before any vote, and what each vote of each rule adds."""
        prior = np.log(self.good_share / (1 - self.good_share))
        evidence = np.log(self.chances[1] / self.chances[0])
        # A vote never counts for its opposite, and silence never counts against a document.
        return float(prior), np.clip(evidence, [-np.inf, 0, 0], [0, np.inf, np.inf])

    def posterior(self, votes: Column) -> Column:
        """The probability that a document with an array of votes is good."""
        prior, evidence = self.log_odds()
        table = constant(evidence.tolist(), "array<array<double>>")
        added = zip_with(table, votes, lambda by_vote, vote: get(by_vote, vote - BAD))
        return 1 / (
            1 + exp(-aggregate(added, lit(prior), lambda total, each: total + each))
        )


def text_signals(docs: DataFrame) -> DataFrame:
    """For each row, its `doc_id` and some counts over its whole `text`; all 0 for null.

    Words lie between ASCII white space, and `word_chars` counts their code points. `n_symbols`
    counts `#*$%&|<>`. `n_dup_lines` are lines with a word that equal an earlier line.
    `n_repeat_words` lie in a run of 8 words that the text has more than once.
    """
    result = (
        "struct<" + ", ".join(f"{name} bigint" for name in signals.SIGNAL_NAMES) + ">"
    )
    counted = arrow_udf(signals.signals, result)("text")
    return docs.select("doc_id", counted.alias("counted")).select("doc_id", "counted.*")


def fit_label_model(
    votes: DataFrame,
    rules: Sequence[Rule],
    max_rounds: int = 10_000,
    few_patterns: int = 1 << 16,
) -> LabelModel:
    """Run expectation-maximisation on the `votes` of all documents, with any number of rules.

    Documents with equal votes are counted together. Up to `few_patterns` such counts are collected
    once; if more occur, each round is a scan of them. A model that still moves after `max_rounds`
    is logged and is not marked as `converged`.
    """
    tallies, found = materialize_with_metrics(
        votes.groupBy("votes").count(), n_patterns=count("*")
    )
    collected = (
        tallies.orderBy("votes").toArrow()
        if found["n_patterns"] <= few_patterns
        else None
    )
    imagined = _PRIOR_VOTES[:, None] * [
        [1, 1, 1 if rule.good else 1e-9] for rule in rules
    ]

    def improved(log_odds: tuple | None) -> LabelModel:
        expect = partial(signals.expected_votes, n_rules=len(rules), log_odds=log_odds)
        if collected is None:
            shares = tallies.mapInArrow(expect, "place bigint, n double").groupBy(
                "place"
            )
            seen = shares.agg(F.sum("n").alias("n")).toArrow().sort_by("place")
        else:
            (seen,) = expect(collected.to_batches())
        seen = seen["n"].to_numpy().reshape(imagined.shape)
        good_share = (seen[1, 0].sum() + 3) / (seen[:, 0].sum() + 4)
        seen = seen + imagined
        return LabelModel(good_share, seen / seen.sum(axis=2, keepdims=True))

    model = improved(None)
    for _ in range(max_rounds):
        before, model = model, improved(model.log_odds())
        if np.allclose(
            np.append(*before[:2]), np.append(*model[:2]), rtol=1e-7, atol=0
        ):
            return model._replace(converged=True)
    _log.warning("The rules' accuracies have not settled in %d rounds", max_rounds)
    return model


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES
) -> tuple[DataFrame, LabelModel]:
    """Each row's `text_signals`, the rules' `votes` and its posterior `quality`; and the model.

    Every row gets a result and takes part in the estimate, repeats and null ids included. A null
    text is judged as an empty one, and an empty table gives no rows. Texts are read once and
    whole, and a text of ordinary words takes about nine times its size in memory.
    """
    each = (
        when(expr(rule.bad), BAD)
        .when(expr(rule.good or "false"), GOOD)
        .otherwise(ABSTAIN)
        for rule in rules
    )
    voted = stage(text_signals(docs)).withColumn("votes", array(*each))
    model = fit_label_model(voted, rules)
    return voted.withColumn("quality", model.posterior(col("votes"))), model
