"""PII detection and redaction using high-recall patterns, gradient-boosted trees and calibrated thresholds."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import with_kernel_columns, unique_column_name
from ordermill.llm.boosting import (
    Bins,
    Tree,
    logistic_derivatives,
    prior_log_odds,
    sigmoid,
)
from ordermill.llm.pii_candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Candidate,
    find_base_spans,
    extract_features,
    generate_candidates,
)
from ordermill.llm.sampling import sample_by_hash
from ordermill.llm.spans import SPAN_FIELDS, replace_ranges, prefilter_texts

_CANDIDATES_PER_BATCH = 8192
_CALIBRATION_STEPS = 25
_SPANS_TYPE = pa.list_(pa.struct([*SPAN_FIELDS, ("probability", pa.float64())]))
_EXAMPLES_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("features", pa.list_(pa.float64())),
            ("label", pa.bool_()),
        ]
    )
)


@dataclass(frozen=True)
class PiiTrainingConfig:
    """Training parameters. ``max_candidates`` caps the labelled sample; a third is held out for calibration."""

    max_candidates: int = 40_000
    n_trees: int = 60
    tree_depth: int = 5
    learning_rate: float = 0.3
    max_bins: int = 32
    l2: float = 1.0
    target_precision: float = 0.98
    min_probability: float = 0.5


@dataclass(frozen=True)
class PiiModel:
    """Gradient-boosted classifier for PII candidates.

    ``slope`` and ``offset`` convert the margin to log-odds. A kind without a threshold is never accepted.
    """

    bins: Bins
    trees: list[Tree]
    slope: float
    offset: float
    thresholds: dict[str, float]

    def margin(self, features: np.ndarray) -> np.ndarray:
        binned = self.bins.of(features)
        return sum(tree.predict(binned) for tree in self.trees)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.margin(features) + self.offset)


def fit_pii_model(
    labelled_docs: DataFrame, config: PiiTrainingConfig = PiiTrainingConfig()
) -> PiiModel:
    """Train a PII model on rows with ``text`` and ``labels``, an array of ``kind``, ``start`` and ``end`` structs.

    A candidate that exactly matches a label is a positive example; one that only overlaps a label is a negative.
    A label with a null kind marks a non-PII range; add one covering the full text if all its PII is labelled.
    Candidates outside all labels are ignored. With too few examples, the model adds nothing to the base patterns.
    """

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_examples = [
                list(_extract_training_examples(row["text"] or "", row["labels"] or []))
                for row in batch.to_pylist()
            ]
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "examples": pa.array(row_examples, _EXAMPLES_TYPE),
                }
            )

    schema = "draw long, examples array<struct<kind: string, features: array<double>, label: boolean>>"
    candidates = labelled_docs.select(
        "text", "labels", F.xxhash64("text").alias("draw")
    ).mapInArrow(extract_examples, schema)
    examples = (
        candidates.select("draw", F.posexplode("examples"))
        .select("draw", "pos", "col.*")
        .distinct()
    )
    sample = sample_by_hash(examples, examples.columns, config.max_candidates).toArrow()
    is_holdout = sample["draw"].to_numpy() % 3 == 0
    if is_holdout.all() or not is_holdout.any():
        return PiiModel(Bins([]), [], 0.0, 0.0, {})
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    kinds = sample["kind"].to_numpy()
    labels = sample["label"].to_numpy().astype(float)
    model = _fit_boosted_trees(features[~is_holdout], labels[~is_holdout], config)
    return _calibrate_model(
        model, features[is_holdout], kinds[is_holdout], labels[is_holdout], config
    )


def find_pii(docs: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """Add a ``pii_spans`` column (``kind``, ``start``, ``end``, ``base``, ``probability``) to ``docs``.

    Spans are sorted in ``KINDS`` order, then by start offset. Base pattern matches are always kept and have a null
    probability. Candidates that meet their kind's threshold are added in descending order of probability (ties:
    earliest, then longest), unless they overlap an already selected span.

    Each row is scanned independently and without truncation, so duplicate rows get identical results and empty
    input gives empty output. Null or empty texts have no spans. An existing ``pii_spans`` column is overwritten;
    all other columns pass through, including nulls.
    """
    return with_kernel_columns(
        docs,
        [text],
        lambda: partial(_detect_pii_spans, model),
        {"pii_spans": _SPANS_TYPE},
    )


def redact_pii(docs: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """Replace each span detected by ``find_pii`` with a placeholder such as ``[EMAIL]``. Nothing else changes."""
    redacted_col = unique_column_name(docs, "redacted")

    def redact(texts: pa.Array) -> dict:
        redacted_texts = [None] * len(texts)
        for row_idx, spans in enumerate(_detect_pii_spans(model, texts)["pii_spans"]):
            if spans:
                replacements = [
                    (start, end, f"[{kind.upper()}]") for kind, start, end, *_ in spans
                ]
                redacted_texts[row_idx] = replace_ranges(
                    texts[row_idx].as_py(), replacements
                )
        return {redacted_col: redacted_texts}

    redacted_docs = with_kernel_columns(
        docs, [text], lambda: redact, {redacted_col: pa.string()}
    )
    return redacted_docs.withColumn(text, F.coalesce(redacted_col, text)).drop(
        redacted_col
    )


def _extract_training_examples(text: str, labels: list[dict]) -> Iterator[tuple]:
    labelled_spans = {(label["kind"], label["start"], label["end"]) for label in labels}
    is_labelled = np.zeros(len(text), bool)
    for label in labels:
        is_labelled[label["start"] : label["end"]] = True
    for candidate in generate_candidates(text):
        if is_labelled[candidate.start : candidate.end].any():
            yield candidate.kind, list(
                map(float, extract_features(text, candidate))
            ), candidate in labelled_spans


def _fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, config: PiiTrainingConfig
) -> PiiModel:
    bins = Bins.fit(features, config.max_bins)
    prior = prior_log_odds(labels)
    rows, counts = np.unique(
        np.column_stack([bins.of(features), labels.astype(int)]),
        axis=0,
        return_counts=True,
    )
    binned = rows[:, :-1]
    log_odds = np.full(len(rows), prior)
    trees = []
    for _ in range(config.n_trees):
        residual, hessian = logistic_derivatives(rows[:, -1], log_odds)
        trees.append(
            Tree.fit(
                binned,
                residual * counts,
                hessian * counts,
                config.tree_depth,
                config.l2,
            )
        )
        log_odds += config.learning_rate * trees[-1].predict(binned)
    return PiiModel(bins, trees, config.learning_rate, prior, {})


def _calibrate_model(
    model: PiiModel,
    features: np.ndarray,
    kinds: np.ndarray,
    labels: np.ndarray,
    config: PiiTrainingConfig,
) -> PiiModel:
    """Fit Platt scaling on the holdout set, then pick the lowest threshold per kind that meets the target precision."""
    inputs = np.column_stack([model.margin(features), np.ones(len(labels))])
    initial_weights = weights = np.array([model.slope, model.offset])
    for _ in range(_CALIBRATION_STEPS):
        residual, sample_hessian = logistic_derivatives(labels, inputs @ weights)
        hessian = (inputs.T * sample_hessian) @ inputs + config.l2 * np.eye(2)
        weights = (
            weights
            + np.linalg.solve(
                hessian, inputs.T @ residual - config.l2 * (weights - initial_weights)
            )
            / 2
        )
    probability = sigmoid(inputs @ weights)

    thresholds = {}
    for kind in KINDS:
        scores = probability[kinds == kind]
        kind_labels = labels[kinds == kind]
        for threshold in np.unique(
            np.maximum(np.r_[0, scores], config.min_probability)
        ):
            accepted_labels = kind_labels[scores >= threshold]
            if (
                len(accepted_labels)
                and accepted_labels.mean() >= config.target_precision
            ):
                thresholds[kind] = float(threshold)
                break
    return replace(
        model, slope=float(weights[0]), offset=float(weights[1]), thresholds=thresholds
    )


def _detect_pii_spans(model: PiiModel, texts: pa.Array) -> dict:
    prefiltered = dict(prefilter_texts(texts, PREFILTER_PATTERN))
    accepted = {row_idx: [] for row_idx in prefiltered}
    candidates = (
        (row_idx, candidate)
        for row_idx, text in prefiltered.items()
        for candidate in generate_candidates(text)
        if candidate.kind in model.thresholds
    )
    while batch := list(islice(candidates, _CANDIDATES_PER_BATCH)):
        features = np.array(
            [
                extract_features(prefiltered[row_idx], candidate)
                for row_idx, candidate in batch
            ],
            float,
        )
        for (row_idx, candidate), probability in zip(
            batch, model.probability(features).tolist()
        ):
            if probability >= model.thresholds[candidate.kind]:
                accepted[row_idx].append((candidate, probability))
    spans = {
        row_idx: _select_spans(text, accepted[row_idx])
        for row_idx, text in prefiltered.items()
    }
    return {"pii_spans": [spans.get(row_idx, []) for row_idx in range(len(texts))]}


def _select_spans(text: str, accepted: list[tuple[Candidate, float]]) -> list[tuple]:
    spans, covered = [], bytearray(len(text))
    ranked_candidates = sorted(
        accepted, key=lambda item: (-item[1], item[0].start, -item[0].end)
    )
    for (kind, start, end), probability in [
        *((span, None) for span in find_base_spans(text)),
        *ranked_candidates,
    ]:
        if probability is None or covered.find(1, start, end) < 0:
            spans.append((kind, start, end, probability is None, probability))
            covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))
