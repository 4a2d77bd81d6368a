"""Test connected components against a naive set-merging reference implementation."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm.arrays import label_components
from airshed.llm.components import connected_components
from tests.llm.corpus import find_component_roots, table


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
@settings(deadline=None, database=None)
def test_union_find_labels_components_by_smallest_node(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(enumerate(label_components(20, left, right))) == find_component_roots(
        range(20), edges
    )


def test_resolves_roots_for_long_path_star_and_small_components(spark, small_pieces):
    rng = random.Random(1)
    path = rng.sample(range(-300, 300), 600)
    edges = [*zip(path, path[1:]), *((9999, spoke) for spoke in range(1000, 1500))]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(150)
    ]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    actual_df = connected_components(
        table(
            spark, [*edges, *edges[:9], (None, 1), (7000, 7000)], "a BIGINT, b BIGINT"
        )
    )
    assert sorted(actual_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
