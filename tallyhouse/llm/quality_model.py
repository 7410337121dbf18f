"""Calibrated per-view document classifiers and an ensemble that combines them."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.logistic import fit_logistic, sigmoid
from tallyhouse.llm.quality_features import TOKEN_BITS
from tallyhouse.llm.words import lists_to_matrix

NUM_FOLDS = 3

# G-test critical value at p = 0.0001: one in 10,000 unrelated tokens reaches it by chance.
MIN_TOKEN_EVIDENCE = 15.1

# Smooths the token density denominator so that one word cannot dominate a very short text.
_PADDING_TOKENS = 20

_TOKEN_PENALTY = 0.05
_NUMERIC_PENALTY = 1.0


class ViewFeatures(NamedTuple):
    """Features for one view: a ``numbers`` row per document, and ``tokens`` with their ``rows``."""

    numbers: np.ndarray
    rows: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, view: pa.StructArray) -> ViewFeatures:
        numeric, tokens = view.flatten()
        rows = np.repeat(
            np.arange(len(view), dtype=np.int32), pc.list_value_length(tokens)
        )
        return cls(
            lists_to_matrix(numeric).astype(float), rows, tokens.flatten().to_numpy()
        )

    def token_features(self, tokens: np.ndarray, strengths: np.ndarray) -> np.ndarray:
        """Return the max, log-scaled sum and density of matched token strengths per document."""
        lexicon = np.zeros(1 << TOKEN_BITS, np.float32)
        lexicon[tokens] = strengths
        matches = np.flatnonzero(lexicon[self.tokens])
        rows = self.rows[matches]
        strength = lexicon[self.tokens[matches]]
        max_strength = np.zeros(len(self.numbers), np.float32)
        np.maximum.at(max_strength, rows, strength)
        total = np.bincount(rows, strength, len(max_strength))
        density = (
            100
            * total
            / (np.bincount(self.rows, minlength=len(total)) + _PADDING_TOKENS)
        )
        return np.column_stack([max_strength, np.log1p(total), np.sqrt(density)])


class ViewModel(NamedTuple):
    """Logistic regression on standardised numeric features and a learned token lexicon.

    Weights are shared across tokens, so each token needs only a few training examples.
    """

    mean: np.ndarray
    scale: np.ndarray
    tokens: np.ndarray
    strengths: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, features: ViewFeatures, labels: np.ndarray) -> ViewModel:
        """Fit on the examples labelled 0 or 1, skipping NaN labels.

        Token features use a leave-one-out lexicon. The weights therefore reflect how well the
        lexicon generalises to unseen documents, which makes it safe to include rare tokens.
        """
        mean = features.numbers.mean(axis=0)
        scale = features.numbers.std(axis=0) + 0.01
        class_sizes = np.array([np.sum(labels == 0), np.sum(labels == 1)])
        tokens, doc_counts = _count_tokens_by_label(features, labels)

        def build_model(counts: np.ndarray) -> ViewModel:
            return cls(
                mean,
                scale,
                *_select_predictive_tokens(tokens, counts, class_sizes[:, None]),
                np.empty(0),
            )

        def build_loo_design(label: int) -> np.ndarray:
            loo_counts = doc_counts.copy()
            loo_counts[label] -= loo_counts[label] > 0
            return build_model(loo_counts).design(features)[labels == label]

        design = np.concatenate([build_loo_design(0), build_loo_design(1)])
        penalty = np.full(design.shape[1], _TOKEN_PENALTY)
        penalty[1 : 1 + len(mean)] = _NUMERIC_PENALTY
        weights = fit_logistic(design, np.repeat([0.0, 1.0], class_sizes), penalty)
        return build_model(doc_counts)._replace(weights=weights)

    def design(self, features: ViewFeatures) -> np.ndarray:
        z_scores = np.clip((features.numbers - self.mean) / self.scale, -8, 8)
        return _with_bias(
            z_scores, features.token_features(self.tokens, self.strengths)
        )

    def log_odds(self, features: ViewFeatures) -> np.ndarray:
        return self.design(features) @ self.weights


class DefectModel(NamedTuple):
    """An ensemble of calibrated per-view models, with ``blend`` weights for their log odds."""

    views: Mapping[str, ViewModel]
    blend: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Mapping[str, ViewFeatures],
        labels: Mapping[str, np.ndarray],
        gold_idx: np.ndarray,
    ) -> DefectModel:
        """Fit each view on its own labels. ``gold_idx`` indexes the human-labelled examples.

        Calibration (Platt, 1999) and blending use only the out-of-fold scores of those examples,
        so an uninformative view never makes confident predictions.
        """
        views, calibrated_logits = {}, []
        for name, view in features.items():
            y_true = labels[name][gold_idx]
            oof_logits = np.zeros(len(gold_idx))
            for fold in range(NUM_FOLDS):
                train_labels = labels[name].copy()
                train_labels[gold_idx[fold::NUM_FOLDS]] = np.nan
                logits = ViewModel.fit(view, train_labels).log_odds(view)
                oof_logits[fold::NUM_FOLDS] = logits[gold_idx[fold::NUM_FOLDS]]
            intercept, slope = fit_logistic(
                _with_bias(oof_logits), y_true, 1.0, prior=[0, 1]
            )
            model = ViewModel.fit(view, labels[name])
            weights = slope * model.weights
            weights[0] += intercept
            views[name] = model._replace(weights=weights)
            calibrated_logits.append(intercept + slope * oof_logits)

        # The prior assumes independent views, whose log odds relative to the base rate add up.
        base_logit = np.log((y_true.sum() + 1) / (len(y_true) - y_true.sum() + 1))
        design = _with_bias(*(logits - base_logit for logits in calibrated_logits))
        blend = fit_logistic(design, y_true, 1.0, prior=[base_logit, *[1] * len(views)])
        return cls(
            views, np.array([blend[0] - base_logit * blend[1:].sum(), *blend[1:]])
        )

    def chance(self, features: Mapping[str, ViewFeatures]) -> np.ndarray:
        logits = (model.log_odds(features[name]) for name, model in self.views.items())
        return sigmoid(_with_bias(*logits) @ self.blend)


def _count_tokens_by_label(
    features: ViewFeatures, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens seen more than once under label 1 and their document counts per label."""
    tokens_by_label = (
        features.tokens[(labels == label)[features.rows]] for label in (0, 1)
    )
    counts = np.stack(
        [np.bincount(tokens, minlength=1 << TOKEN_BITS) for tokens in tokens_by_label]
    )
    tokens = np.flatnonzero(counts[1] > 1)
    return tokens, counts[:, tokens]


def _select_predictive_tokens(
    tokens: np.ndarray, counts: np.ndarray, class_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens that a G-test associates with label 1, with precision-based strengths."""
    g_stat = np.zeros(len(tokens))
    for observed in (counts, class_sizes - counts):
        expected = np.maximum(
            observed.sum(axis=0) * class_sizes / max(class_sizes.sum(), 1), 1e-9
        )
        g_stat += 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
            axis=0
        )
    is_predictive = (g_stat >= MIN_TOKEN_EVIDENCE) & (
        counts[1] * class_sizes[0] > counts[0] * class_sizes[1]
    )
    return (
        tokens[is_predictive],
        (counts[1] / (counts.sum(axis=0) + 1))[is_predictive] ** 4,
    )


def _with_bias(*columns: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(columns[0])), *columns])
