"""Find all maximal scoring segments of a sequence (Ruzzo and Tompa, 1999) and estimate their significance."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

_PRIOR_SCORE = 3.0


def maximal_segments(
    hits: Iterable[tuple[int, float]], gap_score: float
) -> list[tuple[int, int, float]]:
    """Return all maximal scoring segments as (start, end, score), in linear time.

    These are the highest-scoring segment and, recursively, the highest-scoring segments on either side of it.

    ``hits`` contains (token position, positive score) pairs in position order. All other tokens score
    ``gap_score``, which must not be positive. Segments are merged only if that increases the score.
    """
    # Each candidate is (start, end, prefix sum at start, prefix sum at end, predecessor), where the predecessor
    # is the index of the nearest earlier candidate with a lower starting prefix sum.
    candidates: list[tuple[int, int, float, float, int]] = []
    end_sum, end = 0.0, 0
    for start, score in hits:
        start_sum = end_sum + (start - end) * gap_score
        end_sum, end, prev_idx = start_sum + score, start + 1, len(candidates) - 1
        while True:
            while prev_idx >= 0 and candidates[prev_idx][2] >= start_sum:
                prev_idx = candidates[prev_idx][4]
            if prev_idx < 0 or candidates[prev_idx][3] >= end_sum:
                break
            merge_idx = prev_idx
            start, _, start_sum, _, prev_idx = candidates[merge_idx]
            del candidates[merge_idx:]
        candidates.append((start, end, start_sum, end_sum, prev_idx))
    return [
        (start, end, end_sum - start_sum)
        for start, end, start_sum, end_sum, _ in candidates
    ]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution of log-odds segment scores (Karlin and Altschul, 1990).

    In ``n`` tokens, ``rate * n * exp(-s)`` segments are expected to score above ``s`` by chance. A text's maximum
    segment score therefore follows a Gumbel distribution that shifts with the logarithm of the text length.
    """

    log_rate: float

    @classmethod
    def fit(
        cls, background_scores: Sequence[float], n_tokens: int
    ) -> "ExtremeValueLaw":
        """Fit the rate so that the expected number of segments above the median score matches the observed number.

        One pseudo-observation is added so that the fit is defined for empty input.
        """
        scores = [*background_scores, _PRIOR_SCORE]
        return cls(float(np.log(len(scores) / 2 / (n_tokens + 1)) + np.median(scores)))

    def surprise(self, scores: Sequence[float], n_tokens: int) -> np.ndarray:
        """Return the negative log probability that some segment in ``n_tokens`` tokens reaches each score by chance."""
        log_expected = (
            self.log_rate + np.log(max(n_tokens, 1)) - np.asarray(scores, np.float64)
        )
        # An expected count far below 1 approximates the p-value, so use its logarithm directly to avoid underflow.
        clipped = np.maximum(log_expected, -30)
        return clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))
