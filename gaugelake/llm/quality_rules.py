"""Quality filtering by weak supervision, without labels.

Each rule votes for a document, against it, or abstains. Expectation-maximisation then estimates from their agreement
how accurate each rule is on good and on bad documents (Dawid and Skene, 1979), and a document is judged by its
posterior probability of being good. One unreliable rule can't reject a document, as it does where all must pass.

The texts are read once. The fit needs only the count of each pattern of votes, of which there are at most
``3 ** len(rules)`` however large the corpus is.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm import text as kinds
from gaugelake.llm.batches import Arrays, compute_text_metrics
from gaugelake.llm.documents import prepare_texts
from gaugelake.llm.text import (
    TextBatch,
    combine_hashes,
    hash_windows,
    counts_to_offsets,
    is_duplicate_in_group,
    sum_groups,
)
from gaugelake.workspace import materialize

MAX_RULES = 13
WINDOW_WORDS = 5
STATISTICS = (
    *(
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_lines",
        "n_letters",
        "n_capitals",
    ),
    *(
        "n_stops",
        "n_lettered_words",
        "n_plain_words",
        "n_short_words",
        "n_distinct_words",
    ),
)


class Rule(NamedTuple):
    """SQL conditions on the ``STATISTICS``. The rule abstains if neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


RULES = (
    Rule("length", "n_words >= 50", "n_words < 10"),
    Rule(
        "word_length",
        "word_chars / n_words BETWEEN 3 AND 8",
        "word_chars / n_words NOT BETWEEN 2 AND 12",
    ),
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule("letters", "n_letters > 0.92 * word_chars", "n_letters < 0.8 * word_chars"),
    Rule(
        "lettered_words",
        "n_lettered_words > 0.95 * n_words",
        "n_lettered_words < 0.8 * n_words",
    ),
    Rule(
        "plain_words", "n_plain_words > 0.9 * n_words", "n_plain_words < 0.75 * n_words"
    ),
    Rule("capitals", "n_capitals < 0.1 * n_letters", "n_capitals > 0.4 * n_letters"),
    Rule(
        "short_words",
        "n_short_words / n_words BETWEEN 0.15 AND 0.6",
        "n_short_words + 2 < 0.08 * n_words",
    ),
    Rule(
        "sentences",
        "n_stops / n_words BETWEEN 0.02 AND 0.25",
        "2 * n_stops > n_words OR n_stops < n_words DIV 200",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines < 0.1 * n_lines AND n_lines > 2",
        "n_dup_lines > 0.3 * n_lines",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words < 0.05 * n_words",
        "n_repeat_words > 0.2 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words > 4 * sqrt(n_words)",
        "n_distinct_words + 3 < 2 * sqrt(n_words)",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and how often each rule is right when it votes on a good and on a bad one."""

    prior: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray, max_steps: int = 500) -> Self:
        """Estimate from patterns of votes, one a row, and the number of documents with each.

        The starting values also count as ten documents, which settles what no document tells. A rule is taken to be no
        worse than chance; that is what tells the good class from the bad.
        """
        n_rules, weight = votes.shape[1], 10
        model = start = cls(0.8, np.full(n_rules, 0.95), np.full(n_rules, 0.5))

        def accuracy(
            members: np.ndarray, right_vote: int, assumed: np.ndarray
        ) -> np.ndarray:
            return (members @ (votes == right_vote) + weight * assumed) / (
                members @ (votes != 0) + weight
            )

        for _ in range(max_steps):
            good = counts * model.posterior(votes)
            on_good = accuracy(good, 1, start.accuracy_on_good)
            on_bad = np.maximum(
                accuracy(counts - good, -1, start.accuracy_on_bad), 1 - on_good
            )
            change = np.abs(
                [on_good - model.accuracy_on_good, on_bad - model.accuracy_on_bad]
            ).max()
            model = cls(
                (good.sum() + weight * start.prior) / (counts.sum() + weight),
                on_good,
                on_bad,
            )
            if change < 1e-9:
                break
        return model

    def _log_odds(self) -> tuple[float, np.ndarray]:
        """Those of the prior, and what each rule adds by voting against, by abstaining and by voting for."""
        on_good = self.accuracy_on_good
        on_bad = self.accuracy_on_bad
        ratios = np.column_stack(
            [(1 - on_good) / on_bad, np.ones(len(on_good)), on_good / (1 - on_bad)]
        )
        return float(np.log(self.prior / (1 - self.prior))), np.log(ratios)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        prior, evidence = self._log_odds()
        return 0.5 + 0.5 * np.tanh(
            (prior + evidence[np.arange(votes.shape[1]), votes + 1].sum(axis=1)) / 2
        )

    def probability(self, votes: Column) -> Column:
        """``posterior`` for an array column of votes."""
        prior, evidence = self._log_odds()
        terms = (
            F.lit(weights)[votes[rule] + 1]
            for rule, weights in enumerate(evidence.tolist())
        )
        return 0.5 + 0.5 * F.tanh(sum(terms, F.lit(prior)) / 2)


def score_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES
) -> tuple[DataFrame, LabelModel]:
    """For each row: ``doc_id``, the ``STATISTICS``, the ``votes`` and ``p_good``; and the model fitted on all rows.

    A text without words gets no votes and a probability of 0, and plays no part in the fit.
    """
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"There must be 1 to {MAX_RULES} rules, not {len(rules)}")
    measured = compute_text_metrics(
        F.col("text"),
        _compute_text_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
    )
    statistics = (
        prepare_texts(docs)
        .select("doc_id", measured.alias("measured"))
        .select("doc_id", "measured.*")
    )
    has_words = F.col("n_words") > 0
    votes = F.array(
        *(F.when(has_words, rule.vote()).otherwise(0).cast("byte") for rule in rules)
    )
    voted = materialize(statistics.withColumn("votes", votes))

    patterns = voted.filter(has_words).groupBy("votes").count().toArrow()
    matrix = (
        patterns["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(rules))
    )
    order = np.lexsort(matrix.T)
    model = LabelModel.fit(matrix[order], patterns["count"].to_numpy()[order])
    return (
        voted.withColumn(
            "p_good",
            F.when(has_words, model.probability(F.col("votes"))).otherwise(0.0),
        ),
        model,
    )


def _compute_text_statistics(some: pa.Array) -> Arrays:
    """Words are runs of anything but ASCII white space. A plain word has letters and at most one other character."""
    texts = TextBatch(some)
    words = texts.words()
    lines = texts.runs(texts.kinds != kinds.NEWLINE)
    hashes, owners = texts.hashes(words), words.owners

    def per_text(places: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(places, texts.offsets))

    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    others = np.flatnonzero(texts.kinds == kinds.SYMBOL)
    letters_before = counts_to_offsets(texts.kinds <= kinds.MARK)
    n_letters = letters_before[words.ends] - letters_before[words.starts]
    is_plain = (n_letters > 0) & (words.lengths - n_letters <= 1)

    starts, windows = hash_windows(hashes, words.offsets, WINDOW_WORDS)
    _, window_kinds, n_found = np.unique(
        combine_hashes(owners[starts], windows), return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[starts[n_found[window_kinds] > 1, None] + np.arange(WINDOW_WORDS)] = (
        True
    )

    return {
        "n_words": words.counts,
        "word_chars": sum_groups(words.lengths, words.offsets),
        "n_symbols": per_text(
            others[np.isin(texts.codes[others], [*map(ord, kinds.SYMBOLS)])]
        ),
        "n_dup_lines": sum_groups(
            has_word & is_duplicate_in_group(texts.hashes(lines), lines.owners),
            lines.offsets,
        ),
        "n_repeat_words": sum_groups(is_repeated, words.offsets),
        "n_lines": sum_groups(has_word, lines.offsets),
        "n_letters": sum_groups(n_letters, words.offsets),
        "n_capitals": per_text(np.flatnonzero(texts.kinds == kinds.UPPER)),
        "n_stops": per_text(np.flatnonzero(texts.kinds == kinds.STOP)),
        "n_lettered_words": sum_groups(n_letters > 0, words.offsets),
        "n_plain_words": sum_groups(is_plain, words.offsets),
        "n_short_words": sum_groups(is_plain & (n_letters <= 3), words.offsets),
        "n_distinct_words": sum_groups(
            ~is_duplicate_in_group(hashes, owners), words.offsets
        ),
    }
