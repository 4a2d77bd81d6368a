"""Data mixing recipes and token budget allocation over a domain-language-source tree."""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

# Matches every source or language not listed in the recipe, including null.
WILDCARD = "*"
MAX_LEAVES = 1_000_000


class Leaf(NamedTuple):
    """A root-to-leaf path, identified by the names used in the recipe."""

    domain: str
    lang: str
    source: str


@dataclass(frozen=True)
class Domain:
    """The relative weight of a domain and the relative weights of its sources."""

    weight: float
    sources: Mapping[str, float]


@dataclass(frozen=True)
class Recipe:
    """Target mixing weights, relative to sibling nodes. Nodes with a missing or zero weight are never sampled.

    The target size is ``total_tokens`` if set, otherwise ``corpus_share`` of the tokens with a positive weight. Each
    document is used at most ``max_epochs`` times.
    """

    domains: Mapping[str, Domain]
    languages: Mapping[str, float]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 1

    def __post_init__(self) -> None:
        sources = [
            entry
            for domain in self.domains.values()
            for entry in domain.sources.items()
        ]
        if len(dict(sources)) < len(sources):
            raise ValueError("A source belongs to one domain only.")
        if len(sources) * len(self.languages) > MAX_LEAVES:
            raise ValueError(
                f"A recipe has at most {MAX_LEAVES} leaves; pool small sources as {WILDCARD!r}."
            )
        weights = [
            *dict(sources).values(),
            *self.languages.values(),
            *(d.weight for d in self.domains.values()),
        ]
        if not all(
            0 <= value < math.inf
            for value in (*weights, self.total_tokens or 0, self.corpus_share)
        ):
            raise ValueError("Weights and budgets must be finite and not negative.")
        if self.max_epochs < 1:
            raise ValueError("At least one epoch is needed.")

    def weights(self, leaf: Leaf) -> tuple[float, float, float]:
        """Return the domain, language and source weights of a leaf."""
        domain = self.domains[leaf.domain]
        return domain.weight, self.languages[leaf.lang], domain.sources[leaf.source]

    def budgets(self, token_counts: Mapping[Leaf, int]) -> dict[Leaf, int]:
        """Compute the token budget of each non-empty leaf from the available token counts.

        A node's capacity is the total capacity of its leaves. A child's shortfall is redistributed to its siblings
        first, and moves up to the parent's siblings only once the parent's capacity is exhausted.
        """
        eligible = {
            leaf: count
            for leaf, count in token_counts.items()
            if count and all(self.weights(leaf))
        }
        total = (
            round(self.corpus_share * sum(eligible.values()))
            if self.total_tokens is None
            else self.total_tokens
        )
        return self._hand_down(
            total,
            {leaf: count * self.max_epochs for leaf, count in eligible.items()},
            0,
        )

    def _hand_down(
        self, budget: int, capacity: Mapping[Leaf, int], depth: int
    ) -> dict[Leaf, int]:
        if depth == len(Leaf._fields):
            return dict.fromkeys(capacity, budget)
        subtrees = defaultdict(dict)
        weights = {leaf[depth]: self.weights(leaf)[depth] for leaf in capacity}
        for leaf, tokens in capacity.items():
            subtrees[leaf[depth]][leaf] = tokens
        shares = allocate_budget(
            budget,
            weights,
            {child: sum(leaves.values()) for child, leaves in subtrees.items()},
        )
        allocations = (
            self._hand_down(shares[child], leaves, depth + 1)
            for child, leaves in subtrees.items()
        )
        return {
            leaf: tokens
            for allocation in allocations
            for leaf, tokens in allocation.items()
        }


def allocate_budget(
    budget: int, weights: Mapping[str, float], capacity: Mapping[str, int]
) -> dict[str, int]:
    """Allocate a budget across siblings in proportion to their positive weights, capping each at its capacity.

    Tokens left over after rounding down are assigned by the largest remainder method, with ties broken by name.
    """
    exact_weights = {name: Fraction(str(weight)) for name, weight in weights.items()}
    remaining_budget = Fraction(budget)
    remaining_weight = sum(exact_weights.values())
    shares = {}
    for name in sorted(
        exact_weights, key=lambda name: capacity[name] / exact_weights[name]
    ):
        shares[name] = min(
            capacity[name], remaining_budget * exact_weights[name] / remaining_weight
        )
        remaining_budget = remaining_budget - shares[name]
        remaining_weight = remaining_weight - exact_weights[name]
    leftover_tokens = sum(share % 1 for share in shares.values())
    ranked = sorted(shares, key=lambda name: (-(shares[name] % 1), name))
    return {
        name: math.floor(shares[name]) + (rank < leftover_tokens)
        for rank, name in enumerate(ranked)
    }
