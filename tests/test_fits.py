"""Tests for sharing the driver JVM heap between concurrent model fits."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier, Event

import pytest

from airshed.models.fits import (
    MODEL_HEAP_FRACTION,
    MAX_CONCURRENT_MODELS,
    HeapReservations,
    max_concurrent_fits,
)
from airshed.models.learners import Boosting, Forest
from airshed.models.mllib import estimate_heap_bytes


def test_small_models_run_concurrently():
    reservations = HeapReservations()
    barrier = Barrier(4, timeout=10)

    def reserve_and_wait(size: int) -> None:
        with reservations.reserve(size, 100):
            barrier.wait()

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(reserve_and_wait, [25] * 4))


def test_oversized_model_waits_for_exclusive_heap_access():
    reservations = HeapReservations()
    acquired = Event()

    def reserve_oversized() -> None:
        with reservations.reserve(500, 100):
            acquired.set()

    with ThreadPoolExecutor(1) as pool:
        with reservations.reserve(1, 100):
            pool.submit(reserve_oversized)
            assert not acquired.wait(0.2)
        assert acquired.wait(10)


def test_failed_fit_releases_reservation():
    reservations = HeapReservations()
    for _ in range(2):
        with pytest.raises(MemoryError), reservations.reserve(100, 100):
            raise MemoryError


def test_small_heap_holds_many_boosted_models_but_only_one_deep_forest():
    capacity, (forest, _) = MODEL_HEAP_FRACTION * 2**30, Forest().parts()[0]
    assert (
        MAX_CONCURRENT_MODELS * estimate_heap_bytes(Boosting(), 10**9)
        < capacity
        < 2 * estimate_heap_bytes(forest, 10**9)
    )
    assert 3 * estimate_heap_bytes(forest, 1000) < capacity


@pytest.mark.parametrize(
    ("forest", "n_rows"),
    [(Forest(), 10**9), (Forest(n_trees=199, max_depth=30), 110_000)],
)
def test_large_forest_splits_to_fit_small_heap_and_preserves_tree_count(forest, n_rows):
    parts, weights = zip(*forest.parts(n_rows), strict=True)
    assert (
        2 * max(estimate_heap_bytes(part, n_rows) for part in parts)
        < MODEL_HEAP_FRACTION * 2**30
    )
    assert sum(part.n_trees for part in parts) == forest.n_trees and sum(
        weights
    ) == pytest.approx(1)
    assert len({part.seed for part in parts}) == len(parts)
    assert {part.max_depth for part in parts} == {forest.max_depth}


def test_concurrency_is_limited_when_fits_saturate_cluster():
    assert [max_concurrent_fits(12, n_tasks) for n_tasks in (1, 3, 12, 100)] == [
        8,
        8,
        2,
        1,
    ]
