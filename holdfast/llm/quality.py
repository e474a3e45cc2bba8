"""Quality filtering by weak supervision: rules vote or abstain, and a label model weights their votes.

No labels are needed. Expectation-maximisation (Dawid and Skene, 1979) estimates each rule's confusion matrix from
the agreement between rules. Each document is then scored by its posterior probability of being good, so a single
unreliable rule cannot reject it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    sizes_to_offsets,
    factorize_pairs,
    softmax,
    to_struct_array,
)
from holdfast.llm.texts import (
    Words,
    as_bytes,
    apply_text_kernel,
    to_raw_bytes,
    sanitize_text,
)
from holdfast.sources.scratch import materialize

BAD, GOOD, ABSTAIN = 0, 1, 2

# Fitting collects one row per vote pattern to the driver, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12

SYMBOLS = b"#*$%&|<>"
MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_plain_words",
    "n_short_words",
    "n_upper_words",
    "n_sentence_ends",
    "n_echoes",
)

# Hard filter for documents that are too short or too repetitive, regardless of the rule votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Prior confusion matrix for each rule: one row per true class, one column per vote.
_PRIOR_VOTES = np.array([[0.45, 0.25, 0.30], [0.02, 0.78, 0.20]])
_PRIOR_CLASSES = np.array([0.2, 0.8])


class Rule(NamedTuple):
    """A labelling function over the text metrics. Checks the SQL conditions `bad`, then `good`; otherwise abstains."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.01 * n_words"),
    Rule(
        "plain_words", "n_plain_words < 0.7 * n_words", "n_plain_words >= 0.9 * n_words"
    ),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars <= 7 * n_words",
    ),
    Rule(
        "function_words",
        "n_short_words < 0.08 * n_words",
        "n_short_words >= 0.15 * n_words",
    ),
    Rule(
        "shouting", "n_upper_words > 0.3 * n_words", "n_upper_words <= 0.05 * n_words"
    ),
    Rule(
        "sentences",
        "n_sentence_ends NOT BETWEEN 0.02 * n_words AND 0.4 * n_words",
        "n_sentence_ends >= 3",
    ),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines = 0"),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.35 * n_words",
        "n_repeat_words <= 0.1 * n_words",
    ),
    Rule("echoes", "n_echoes > 0.2 * n_words", "n_echoes <= 0.06 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """`classes[c]` is the probability of class c (0 bad, 1 good); `votes[r, c, v]` is P(rule r votes v | class c)."""

    rules: tuple[Rule, ...]
    classes: np.ndarray
    votes: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint = self.votes[:, :, :ABSTAIN] * self.classes[:, None]
        return {
            rule.name: float(np.trace(rule_joint) / rule_joint.sum())
            for rule, rule_joint in zip(self.rules, joint)
        }

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its metric columns."""
        log_odds = F.lit(float(np.log(self.classes[GOOD] / self.classes[BAD])))
        for rule, log_likelihood_ratios in zip(
            self.rules, np.log(self.votes[:, GOOD] / self.votes[:, BAD])
        ):
            log_odds += F.lit(log_likelihood_ratios.tolist())[rule.vote()]
        return 1 / (1 + F.exp(-log_odds))


def text_measures(text: str = "text") -> Column:
    """Compute a struct of `MEASURES` over the full text, splitting words on ASCII whitespace. All are 0 for null text.

    - `word_chars`: code points in words. `n_symbols`: characters in `SYMBOLS`.
    - `n_lines`: non-blank lines. `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a trigram that occurs more than once.
    - `n_plain_words`: alphabetic words with ordinary punctuation. `n_short_words`: words of 1 to 3 lowercase letters.
    - `n_upper_words`: uppercase words. `n_sentence_ends`: words that end a sentence with a single punctuation mark.
    - `n_echoes`: words that repeat one of the previous two words.
    """
    return apply_text_kernel(
        _compute_measures,
        ", ".join(f"{name} bigint" for name in MEASURES),
        sanitize_text(text),
    )


def fit_label_model(
    measures: DataFrame,
    rules: Sequence[Rule] = RULES,
    prior_fraction: float = 0.01,
    steps: int = 200,
) -> LabelModel:
    """Fit the label model to the rule votes of all rows, which Spark aggregates into a count per vote pattern.

    The prior has a pseudo-count of 20 plus `prior_fraction` of the row count. It identifies which class is the good
    one, and prevents a corpus with no bad documents from being split on an irrelevant difference.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give 1 to {MAX_RULES} rules")
    vote_counts = (
        measures.groupBy(
            *[rule.vote().alias(f"vote_{i}") for i, rule in enumerate(rules)]
        )
        .count()
        .toArrow()
    )
    vote_counts = vote_counts.sort_by(
        [(name, "ascending") for name in vote_counts.column_names]
    )
    *vote_columns, counts = (column.to_numpy() for column in vote_counts.columns)
    patterns = np.eye(3)[np.column_stack(vote_columns)]
    pseudo_count = 20 + prior_fraction * counts.sum()
    classes = _PRIOR_CLASSES
    votes = np.tile(_PRIOR_VOTES, (len(rules), 1, 1))
    for _ in range(steps):
        expected_counts = counts[:, None] * softmax(
            np.log(classes) + np.einsum("prv,rcv->pc", patterns, np.log(votes))
        )
        classes = _normalise_weights(
            expected_counts.sum(0) + pseudo_count * _PRIOR_CLASSES
        )
        votes = _normalise_weights(
            np.einsum("prv,pc->rcv", patterns, expected_counts)
            + pseudo_count * _PRIOR_VOTES
        )
    return LabelModel(tuple(rules), classes, votes)


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score each row, returning `key`, the `MEASURES`, `base_failed`, `quality_probability`, `kept` and `objections`.

    `kept` is true if the probability is at least `threshold` and the row does not meet `BASE_FAILURE_CONDITION`.
    `objections` lists the rules that voted bad. The texts are read once, and only the vote counts are shuffled.

    Null and empty texts have no words and are not kept. Duplicate rows are each counted and returned, and null keys
    are preserved. Other columns are ignored, and empty input produces an empty result.
    """
    nested_measures = docs.select(
        F.col(key).alias("id"), text_measures(text).alias("measures")
    )
    measures = materialize(nested_measures.select("id", "measures.*"))
    failed_rules = F.array_compact(
        F.array(*[F.when(rule.vote() == BAD, rule.name) for rule in rules])
    )
    scored = measures.select(
        F.col("id").alias(key),
        *MEASURES,
        F.expr(BASE_FAILURE_CONDITION).alias("base_failed"),
        fit_label_model(measures, rules).probability().alias("quality_probability"),
    )
    passes_filter = ~F.col("base_failed") & (F.col("quality_probability") >= threshold)
    return scored.withColumns({"kept": passes_filter, "objections": failed_rules})


def _normalise_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(-1, keepdims=True)


def _compute_measures(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    lines = [list(filter(bytes.strip, text.split(b"\n"))) for text in as_bytes(texts)]
    vocab_bytes, vocab_offsets = to_raw_bytes(words.vocabulary)

    def sum_per_text(vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        return words.total(np.asarray(vocab_values)[words.codes])

    def count_matches(pattern: str) -> np.ndarray:
        return sum_per_text(pc.match_substring_regex(words.vocabulary, pattern))

    return to_struct_array(
        n_words=words.counts,
        word_chars=sum_per_text(pc.utf8_length(words.vocabulary)),
        n_symbols=sum_per_text(
            np.diff(
                sizes_to_offsets(np.isin(vocab_bytes, list(SYMBOLS)))[vocab_offsets]
            )
        ),
        n_dup_lines=np.array(
            [len(text_lines) - len(set(text_lines)) for text_lines in lines]
        ),
        n_repeat_words=words.total(_in_repeated_windows(words)),
        n_lines=np.array([len(text_lines) for text_lines in lines]),
        n_plain_words=count_matches(
            r"""^["'(¿¡«“„]?\pL[\pL\pM'’-]*[")»”]?[.,;:!?]?["')»”]?$"""
        ),
        n_short_words=count_matches(r"^\p{Ll}{1,3}$"),
        n_upper_words=count_matches(r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$"),
        n_sentence_ends=count_matches(r"""[^.!?][.!?]["')»”]?$"""),
        n_echoes=words.total(_find_repeats(words)),
    )


def _in_repeated_windows(words: Words) -> np.ndarray:
    starts = words.windows(3)
    ngram_ids = words.text_no[starts]
    for offset in range(3):
        ngram_ids = factorize_pairs(ngram_ids, words.codes[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(words.codes), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return covered


def _find_repeats(words: Words) -> np.ndarray:
    is_repeated = np.zeros(len(words.codes), bool)
    for distance in (1, 2):
        starts = words.windows(distance + 1)
        is_repeated[starts + distance] |= (
            words.codes[starts] == words.codes[starts + distance]
        )
    return is_repeated
