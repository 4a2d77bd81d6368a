"""An impact-ordered inverted index shard with score-at-a-time search (Anh and Moffat, 2006).

A posting records that a row has a non-zero value in a dimension. Its *impact* is that value quantised to three
significant bits, and a *segment* holds the postings for one dimension and impact. Segments are stored and scanned in
descending order of magnitude, in *tiers* with roughly equal numbers of postings.

After each tier, the Cauchy-Schwarz inequality bounds a row's remaining score by the query norm times the norm of the
row's residual (unread postings plus quantisation error). A query terminates early once this bound prunes all but a few
candidates for its top k, which are then rescored exactly.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from airshed.llm.arrays import run_offsets

IMPACT_BITS = 3
TIERS = 8
# A query terminates early once at most this many candidates remain per requested result.
RESCORED_PER_RESULT = 16


def quantise_impacts(values: np.ndarray) -> np.ndarray:
    """Quantise each integer to the midpoint of the range with the same sign and top ``IMPACT_BITS`` bits."""
    shift = np.maximum(np.frexp(np.abs(values))[1] - IMPACT_BITS, 0).astype(np.int64)
    return np.sign(values) * ((np.abs(values) >> shift << shift) + ((1 << shift) >> 1))


@dataclass(frozen=True)
class ImpactShard:
    """An index shard. ``segments`` lists each segment's tier, dimension, impact and ``postings`` range in scan order.

    ``unread`` holds the residual norm of each row after each tier.
    """

    ids: np.ndarray
    vectors: np.ndarray
    segments: np.ndarray
    postings: np.ndarray
    unread: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "ImpactShard":
        """Build a shard from an integer matrix and its row ids."""
        rows, dimensions = np.nonzero(vectors)
        impacts = quantise_impacts(vectors[rows, dimensions])
        order = np.lexsort((dimensions, impacts, -np.abs(impacts)))
        rows = rows[order]
        dimensions = dimensions[order]
        impacts = impacts[order]
        offsets = run_offsets(impacts, dimensions)
        starts, ends = offsets[:-1], offsets[1:]
        tiers = starts * TIERS // max(len(rows), 1)

        residuals, norms = vectors.astype(np.float64), []
        # Scores are accumulated in single precision. This margin covers the total rounding error.
        margin = np.linalg.norm(residuals, axis=1) * (vectors.shape[1] + 8) * 2.0**-22
        for tier in range(TIERS):
            in_tier = np.repeat(tiers == tier, ends - starts)
            residuals[rows[in_tier], dimensions[in_tier]] -= impacts[in_tier]
            norms.append(np.linalg.norm(residuals, axis=1) + margin)
        segments = np.column_stack(
            [tiers, dimensions[starts], impacts[starts], starts, ends]
        )
        downcast = vectors.astype(
            np.min_scalar_type(-np.abs(vectors).max(initial=0) - 1)
        )
        return cls(
            ids,
            downcast,
            segments,
            rows.astype(np.min_scalar_type(len(ids))),
            np.array(norms, np.float32),
        )

    def to_bytes(self) -> bytes:
        """Serialise the shard as a NumPy archive."""
        archive = io.BytesIO()
        np.savez(archive, **vars(self))
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "ImpactShard":
        """Deserialise a shard written by :meth:`to_bytes`."""
        with np.load(io.BytesIO(data)) as archive:
            return cls(**archive)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, exclude_self: bool
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query id with the ids and exact scores of its top ``k`` rows, breaking ties by smallest id."""
        n_dims = self.vectors.shape[1]
        queries = np.pad(
            queries[:, :n_dims], [(0, 0), (0, max(n_dims - queries.shape[1], 0))]
        )
        excluded = (self.ids[:, None] == query_ids) & exclude_self
        for query_idx, _, candidates in self.possible_members(queries, excluded, k):
            ids = self.ids[candidates]
            scores = self.vectors[candidates] @ queries[query_idx]
            top_k = np.lexsort((ids, -scores))[:k]
            yield query_ids[query_idx], ids[top_k], scores[top_k]

    def possible_members(
        self, queries: np.ndarray, excluded: np.ndarray, k: int
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each query's index, the last tier it scanned, and its top ``k`` candidate rows after pruning."""
        active = np.arange(len(queries))
        weights = np.ascontiguousarray(queries.T, np.float32)
        query_norms = np.linalg.norm(queries.astype(np.float64), axis=1).astype(
            np.float32
        )
        scores = np.where(excluded, np.float32(-np.inf), np.float32(0))
        for tier in range(TIERS):
            for _, dimension, impact, start, end in self.segments[
                self.segments[:, 0] == tier
            ].tolist():
                scores[self.postings[start:end]] += impact * weights[dimension]
            upper_bounds = scores + np.outer(self.unread[tier], query_norms[active])
            is_candidate = upper_bounds >= self._score_to_reach(
                scores, queries[active], k
            )
            done = (
                np.count_nonzero(is_candidate, axis=0) <= RESCORED_PER_RESULT * k
            ) | (tier == TIERS - 1)
            for query_idx, row_mask in zip(active[done], is_candidate.T[done]):
                yield query_idx, tier, np.flatnonzero(row_mask)
            if done.all():
                return
            if done.any():
                active = active[~done]
                weights = weights.compress(~done, 1)
                scores = scores.compress(~done, 1)

    def _score_to_reach(
        self, scores: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a finite lower bound on each query's k-th best score, where one exists.

        Rows are partitioned round-robin, and the top row of each partition is scored exactly.
        """
        min_score = np.finfo(np.float32).min
        n_parts = min(4 * k, len(scores))
        if n_parts < k:
            return np.full(len(queries), min_score)
        top_rows = np.array(
            [
                part + n_parts * scores[part::n_parts].argmax(axis=0)
                for part in range(n_parts)
            ]
        )
        exact_scores = np.einsum("pqd,qd->pq", self.vectors[top_rows], queries).astype(
            np.float32
        )
        return np.sort(
            np.where(
                np.isfinite(np.take_along_axis(scores, top_rows, 0)),
                exact_scores,
                min_score,
            ),
            axis=0,
        )[-k]
