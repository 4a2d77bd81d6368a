"""Tests for forest splitting, learning rate scheduling and early stopping."""

import numpy as np
import pytest
from hypothesis import settings
from hypothesis import strategies as st

from airshed.models.descent import LearningRateSchedule, run_epochs
from airshed.models.learners import Forest

ROWS = st.lists(
    st.tuples(st.integers(0, 5), st.integers(-3, 3), st.integers(0, 99)),
    min_size=1,
    max_size=30,
)


@pytest.mark.parametrize("n_trees", [1, 25, 26, 100, 163])
def test_forest_parts_cover_all_trees_with_distinct_seeds(n_trees):
    parts = Forest(n_trees).parts()
    assert sum(part.n_trees for part, _ in parts) == n_trees and len(
        {part.seed for part, _ in parts}
    ) == len(parts)
    assert all(weight == part.n_trees / n_trees for part, weight in parts)


def test_learning_rate_halves_after_five_plateau_epochs_and_training_stops_after_ten():
    validation_losses = [9, 8, *[8] * 6, 7, *[7.5] * 30]
    learning_rates = {}

    def run_epoch(epoch, learning_rate):
        learning_rates[epoch + 1] = learning_rate
        return 0.0, validation_losses[epoch - 1], epoch + 1

    best_epoch, history = run_epochs(
        run_epoch, 0, LearningRateSchedule(learning_rate=1)
    )
    assert [epoch.learning_rate for epoch in history] == [1] * 7 + [0.5] * 7 + [
        0.25
    ] * 5
    assert all(learning_rates[epoch.epoch] == epoch.learning_rate for epoch in history)
    assert [epoch.epoch for epoch in history if epoch.is_best] == [best_epoch] == [9]
