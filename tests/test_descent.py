"""Tests for the packed sequence blocks read in each gradient descent epoch."""

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from airshed.models import descent
from tests.builders import frame

LENGTH, WIDTH = 6, 3


@pytest.mark.parametrize("shuffled", [False, True])
def test_packing_deduplicates_overlapping_steps_and_preserves_gradient(spark, shuffled):
    rng = np.random.default_rng(0)
    stations = [
        rng.normal(size=(n_rows, WIDTH)).astype(np.float32)
        for n_rows in (40, LENGTH, 25)
    ]
    inputs = np.vstack(
        [
            sliding_window_view(steps.ravel(), LENGTH * WIDTH)[::WIDTH]
            for steps in stations
        ]
    )
    inputs = rng.permutation(inputs) if shuffled else inputs
    labels = rng.normal(size=len(inputs))
    train_mask = rng.integers(2, size=len(inputs))
    rows = (
        {"features": x, "actual": y, "fits": is_train}
        for x, y, is_train in zip(inputs, labels, train_mask, strict=True)
    )
    blocks = descent._pack_blocks(
        frame(
            spark, rows, "features ARRAY<FLOAT>, actual DOUBLE, fits TINYINT"
        ).coalesce(1),
        LENGTH,
    )
    if not shuffled:
        assert sum(len(block.steps) for block in blocks.collect()) == sum(
            steps.nbytes for steps in stations
        )

    weights = rng.normal(size=LENGTH * WIDTH + 1)
    error = inputs @ weights[:-1] + weights[-1] - labels
    expected = [
        error**2 @ train_mask,
        error**2 @ (1 - train_mask),
        *(2 * error * train_mask @ inputs),
        2 * error @ train_mask,
    ]
    np.testing.assert_allclose(
        descent._sum_losses_and_gradient(blocks, 1, LENGTH, weights), expected
    )
