"""An interpretable quality classifier: an additive model with pairwise interactions (Lou et al., 2013).

Shallow trees are boosted in round-robin order, on one feature or feature pair at a time. The trees for each term
are summed into a lookup table, so a document's log-odds are the sum of a few table entries.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import with_kernel_columns
from ordermill.llm.boosting import (
    Bins,
    Tree,
    logistic_derivatives,
    prior_log_odds,
    sigmoid,
)
from ordermill.llm.sampling import sample_by_hash
from ordermill.llm.units import TextUnits, split_lines, split_words

# Each of these features is the fraction of words or lines that match its pattern.
WORD_PATTERNS = {
    "words_with_symbols": r"[#*$%&|<>=_~^{}\\]",
    "words_with_digits": r"[0-9]",
    "words_with_letters": r"\pL",
    "words_in_capitals": r"\p{Lu}\p{Lu}",
    "capitalised_words": r"^\p{Lu}",
    "exclamations": r"[!?]$",
    "sentence_ends": r"\.$",
    "commas": r",$",
}
LINE_PATTERNS = {"finished_lines": r"""[.!?"]\s*$"""}
FEATURES = (
    "n_words",
    "word_length",
    "line_length",
    "short_words",
    "distinct_words",
    "distinct_word_pairs",
    "distinct_lines",
    *WORD_PATTERNS,
    *LINE_PATTERNS,
)


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings. ``max_rows`` caps the labelled sample, which is collected to the driver without its text."""

    max_rows: int = 50_000
    max_bins: int = 64
    cycles: int = 30
    n_pairs: int = 6
    pair_cycles: int = 10
    tree_depth: int = 2
    learning_rate: float = 0.1
    l2: float = 5.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. ``tables`` maps one or two ``FEATURES`` indices to their per-bin log-odds contributions."""

    bins: Bins
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        config: QualityTrainingConfig = QualityTrainingConfig(),
    ) -> "AdditiveModel":
        """Fit the main effects, then the pairwise interactions that best explain the residuals."""
        bins = Bins.fit(features, config.max_bins)
        intercept = prior_log_odds(labels)
        binned = bins.of(features)
        log_odds = np.full(len(labels), intercept)

        def fit_tree(term: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, float]:
            """Fit a tree to the term's histogram and return its lookup table, per-row predictions and gain."""
            shape = tuple(len(bins.edges[feature]) + 1 for feature in term)
            cell_indices = np.ravel_multi_index(binned[:, term].T, shape)
            grid = np.indices(shape).reshape(len(term), -1).T
            derivatives = logistic_derivatives(labels, log_odds)
            residual, hessian = (
                np.bincount(cell_indices, derivative, len(grid))
                for derivative in derivatives
            )
            values = Tree.fit(
                grid, residual, hessian, config.tree_depth + len(term) - 1, config.l2
            ).predict(grid)
            return values.reshape(shape), values[cell_indices], values @ residual

        def boost(terms: list[tuple[int, ...]], cycles: int) -> dict:
            tables = dict.fromkeys(terms, 0.0)
            for term in terms * cycles:
                table, predictions, _ = fit_tree(term)
                tables[term] = tables[term] + config.learning_rate * table
                log_odds[:] += config.learning_rate * predictions
            return tables

        feature_indices = range(features.shape[1])
        main_effects = boost([(feature,) for feature in feature_indices], config.cycles)
        top_pairs = sorted(
            combinations(feature_indices, 2), key=lambda pair: -fit_tree(pair)[2]
        )[: config.n_pairs]
        return cls(bins, intercept, main_effects | boost(top_pairs, config.pair_cycles))

    def probability(self, features: np.ndarray) -> np.ndarray:
        binned = self.bins.of(features)
        return sigmoid(
            self.intercept
            + sum(
                table[tuple(binned[:, term].T)] for term, table in self.tables.items()
            )
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> AdditiveModel:
    """Fit a model to binary ``labels`` using only text features, on the ``max_rows`` labelled ids with the lowest hash.

    Labels with a null value, a null id or no matching document are ignored. Multiple labels for an id are averaged,
    and documents are deduplicated. If there are no usable labels, every score is 0.5.
    """
    valid_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    ).dropna()
    sample = sample_by_hash(
        valid_labels.groupBy("id").agg(F.avg("label").alias("label")),
        ["id"],
        config.max_rows,
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(sample), "id"
    )
    features_df = with_kernel_columns(
        texts,
        ["text"],
        lambda: _extract_features,
        dict.fromkeys(FEATURES, pa.float64()),
    )
    training_data = (
        features_df.drop("text")
        .distinct()
        .orderBy("id", *FEATURES)
        .limit(config.max_rows)
        .toArrow()
    )
    features = np.column_stack([training_data[name].to_numpy() for name in FEATURES])
    return AdditiveModel.fit(features, training_data["label"].to_numpy(), config)


def score_quality(
    docs: DataFrame, model: AdditiveModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column to ``docs`` with the probability of label 1, from 0 to 1.

    Each row is scored independently on its full text, so duplicates get equal scores and empty input returns no rows.
    Null text is treated as empty. Other columns pass through, including nulls; an existing ``score`` is overwritten.
    """

    def score_batch(texts: pa.Array) -> dict:
        features = _extract_features(texts)
        return {
            "score": model.probability(
                np.column_stack([features[name] for name in FEATURES])
            )
        }

    return with_kernel_columns(
        docs, [text_col], lambda: score_batch, {"score": pa.float64()}
    )


def _extract_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    lines = split_lines(texts)
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)
    lengths = words.lengths()
    return {
        "n_words": words.counts.astype(float),
        "word_length": words.total(lengths) / n_words,
        "line_length": words.counts / n_lines,
        "short_words": words.total(lengths <= 3) / n_words,
        "distinct_words": words.distinct() / n_words,
        "distinct_word_pairs": words.distinct(width=2) / np.maximum(n_words - 1, 1),
        "distinct_lines": lines.distinct() / n_lines,
        **{
            name: _count_matching_units(words, pattern) / n_words
            for name, pattern in WORD_PATTERNS.items()
        },
        **{
            name: _count_matching_units(lines, pattern) / n_lines
            for name, pattern in LINE_PATTERNS.items()
        },
    }


def _count_matching_units(units: TextUnits, pattern: str) -> np.ndarray:
    return units.total(
        pc.match_substring_regex(units.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )[units.codes]
    )
