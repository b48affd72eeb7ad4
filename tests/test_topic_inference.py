"""Tests for batched topic inference."""

import numpy as np

from clickrank.operators import topic_batches


def test_inference_converges_quickly_for_very_long_articles(monkeypatch):
    rng = np.random.default_rng(3)
    original_ratios = topic_batches._ratios
    calls = []
    term_weights = rng.gamma(0.3, 1, (20, 6, 3000)).astype(np.float32)
    counts = rng.integers(1, 60, (20, 3000))
    monkeypatch.setattr(
        topic_batches,
        "_ratios",
        lambda *arrays: calls.append(1) or original_ratios(*arrays),
    )
    topic_weights = topic_batches._infer_topic_weights(
        term_weights, counts.astype(np.float32), rng
    ).astype(float)

    exp_digamma = np.exp(topic_batches._digamma(topic_weights))
    updated = (
        exp_digamma
        * np.einsum(
            "aw,atw->at",
            original_ratios(term_weights, counts, exp_digamma),
            term_weights,
        )
        + 1 / 6
    )
    assert np.abs(updated - topic_weights).mean(axis=1).max() < 2e-3
    assert len(calls) < 100
