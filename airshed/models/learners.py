"""Hyperparameters for random forests and gradient-boosted trees. Each maps to an MLlib parameter."""

import math
from dataclasses import dataclass, replace

# Number of quantile bins per feature used to find candidate splits.
BINS = 32
TREES_PER_PART = 25
# Trees with this many leaves in total use about 150 MB of driver heap during training.
LEAVES_PER_PART = 230_000
# Up to this row count, sub-forest size is limited only by ``TREES_PER_PART``.
FULL_PARTS_UP_TO_ROWS = 100_000


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. ``features_per_split`` is ``all``, ``onethird``, ``sqrt`` or ``log2``."""

    n_trees: int = 100
    max_depth: int = 15
    min_leaf_rows: int = 1
    features_per_split: str = "all"
    seed: int = 42

    def parts(self, n_rows: int = 1) -> list[tuple["Forest", float]]:
        """Split into (sub-forest, weight) pairs to be fitted to the same ``n_rows`` rows and averaged.

        Trees are independent, so they can be trained in batches, each with its own seed. The larger the trees can
        grow, the fewer go into a sub-forest, which leaves memory for training other sub-forests concurrently.
        """
        max_leaves = min(2**self.max_depth, math.ceil(n_rows / self.min_leaf_rows))
        max_trees = (
            max(1, LEAVES_PER_PART // max_leaves)
            if n_rows > FULL_PARTS_UP_TO_ROWS
            else TREES_PER_PART
        )
        n_parts = math.ceil(self.n_trees / min(max_trees, TREES_PER_PART))
        sizes = (
            len(range(part_index, self.n_trees, n_parts))
            for part_index in range(n_parts)
        )
        return [
            (
                replace(self, n_trees=size, seed=self.seed + 1_000_003 * part_index),
                size / self.n_trees,
            )
            for part_index, size in enumerate(sizes)
        ]


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees with squared error loss.

    ``row_share`` is the fraction of rows sampled per tree, and ``feature_share`` the fraction of features considered
    per split. A split must reduce its node's variance by ``min_split_gain`` divided by the number of training rows.
    """

    n_rounds: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    row_share: float = 1.0
    feature_share: float = 1.0
    min_split_gain: float = 0.0
    seed: int = 42

    def parts(self, n_rows: int = 1) -> list[tuple["Boosting", float]]:
        """Return a single part regardless of ``n_rows``, since boosted trees must be trained sequentially."""
        return [(self, 1.0)]


Learner = Forest | Boosting
TREE_LEARNERS: dict[str, Learner] = {
    "RandomForest": Forest(),
    "BoostedTrees": Boosting(),
}
