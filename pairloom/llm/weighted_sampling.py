"""Consistent weighted sampling and weighted Jaccard similarity for weighted shingle sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pairloom.llm.batches import find_sorted, unpack_binary_array, positions_within_runs
from pairloom.llm.words import combine

SHINGLE_DTYPE = np.dtype([("key", "<u8"), ("repeats", "<i4"), ("idf", "<f4")])

_POOL_BITS = 12
# Number of shingles per sampling batch, and of columns per matrix multiplication.
_SAMPLE_BATCH_SIZE = 256
_PRODUCT_BATCH_SIZE = 1024


def term_weight(counts: np.ndarray) -> np.ndarray:
    """Return the log-scaled term frequency: 1 + ln(count), or 0 for a count of zero."""
    return np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0.0)


class ConsistentSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    Two weighted sets produce the same sample with probability equal to their weighted Jaccard similarity. A
    shingle's random values are looked up in seeded pools, each indexed by a different bit range of its fingerprint.
    """

    def __init__(self, num_samples: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        shape = (1 << _POOL_BITS, num_samples)
        self._pools = [
            rng.standard_gamma(2, shape, np.float32),
            rng.random(shape, np.float32),
            rng.standard_exponential(shape, np.float32),
            rng.standard_exponential(shape, np.float32),
        ]
        self._columns = np.arange(num_samples)

    def sample(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one fingerprint per sample, combining the selected shingle and its quantized log weight."""
        min_log_rank = np.full(len(self._columns), np.inf, np.float32)
        best_keys = np.zeros(len(min_log_rank), np.uint64)
        best_steps = np.zeros(len(min_log_rank), np.int64)
        log_weights = np.log(weights).astype(np.float32)[:, None]
        pool_indices = [
            (keys.view(np.int64) >> i * _POOL_BITS) & (1 << _POOL_BITS) - 1
            for i in range(4)
        ]
        for start in range(0, len(keys), _SAMPLE_BATCH_SIZE):
            batch = slice(start, start + _SAMPLE_BATCH_SIZE)
            stride, shift, exp_a, exp_b = (
                pool.take(indices[batch], 0)
                for pool, indices in zip(self._pools, pool_indices)
            )
            step = np.floor(log_weights[batch] / stride + shift)
            log_rank = np.log(exp_a + exp_b) - stride * (step - shift + 1)
            min_indices = log_rank.argmin(0), self._columns
            is_lower = log_rank[min_indices] < min_log_rank
            min_log_rank[is_lower], best_steps[is_lower] = (
                log_rank[min_indices][is_lower],
                step[min_indices][is_lower],
            )
            best_keys[is_lower] = keys[batch][min_indices[0]][is_lower]
        return combine(best_steps, best_keys)


def weighted_jaccard(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity (sum of minima / sum of maxima) of all left and right rows.

    Each row has its total ``weight`` and, as ``SHINGLE_DTYPE`` records, the ``shingles`` it may share with others.
    """
    (left_keys, left_rows, weights), (right_keys, right_rows, _) = _expand_occurrences(
        left
    ), _expand_occurrences(right)
    common_keys = np.intersect1d(
        _unique_sorted(left_keys), _unique_sorted(right_keys), assume_unique=True
    )
    overlap = np.zeros((len(left), len(right)))
    ones = np.ones(len(right_keys))
    for start in range(0, len(common_keys), _PRODUCT_BATCH_SIZE):
        batch_keys = common_keys[start : start + _PRODUCT_BATCH_SIZE]
        right_indicators = _to_dense(
            batch_keys, len(right), right_keys, right_rows, ones
        )
        overlap += (
            _to_dense(batch_keys, len(left), left_keys, left_rows, weights)
            @ right_indicators.T
        )
    return overlap / (
        left["weight"].to_numpy()[:, None] + right["weight"].to_numpy() - overlap
    )


def _expand_occurrences(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand shingles into one element per occurrence, returning sorted keys, row indices and marginal weights.

    The minimum of two weights is then a sum over the common elements, which can be computed as a matrix product.
    """
    shingles, offsets = unpack_binary_array(table["shingles"], SHINGLE_DTYPE)
    counts = shingles["repeats"]
    occurrence_indices = positions_within_runs(counts)
    keys = combine(occurrence_indices, np.repeat(shingles["key"], counts))
    row_indices = np.repeat(np.repeat(np.arange(len(table)), np.diff(offsets)), counts)
    weights = np.repeat(shingles["idf"], counts) * (
        term_weight(occurrence_indices + 1) - term_weight(occurrence_indices)
    )
    order = np.argsort(keys)
    return keys[order], row_indices[order], weights[order]


def _unique_sorted(keys: np.ndarray) -> np.ndarray:
    return np.delete(keys, np.flatnonzero(keys[1:] == keys[:-1]))


def _to_dense(
    columns: np.ndarray,
    num_rows: int,
    keys: np.ndarray,
    rows: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """Densify the given columns of a sparse matrix. ``columns`` and the entries' column ``keys`` must be sorted."""
    key_range = slice(
        np.searchsorted(keys, columns[0]), np.searchsorted(keys, columns[-1], "right")
    )
    found, column_indices = find_sorted(columns, keys[key_range])
    matrix = np.zeros((num_rows, len(columns)))
    matrix[rows[key_range][found], column_indices[found]] = values[key_range][found]
    return matrix
