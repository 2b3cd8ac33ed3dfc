"""Binary quantization of randomly rotated unit vectors, for estimating cosine similarity.

The estimator and its error bound follow RaBitQ (Gao and Long, SIGMOD 2024).
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length in double precision, even if squaring its values would overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rotate(unit_vectors: np.ndarray, seed: int) -> np.ndarray:
    """Pad the vectors to a multiple of 64 dimensions and apply a seeded random rotation."""
    return unit_vectors @ _rotation_matrix(unit_vectors.shape[1], seed)


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's packed sign bits and correction factor (its cosine similarity to its sign vector)."""
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / np.sqrt(
        rotated.shape[1]
    )


def cosine_estimators(codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Return one estimator vector per code.

    Its inner product with a rotated unit vector is an unbiased estimate of that vector's cosine similarity
    to the encoded vector.
    """
    signs = 2.0 * np.unpackbits(codes, axis=1) - 1
    return (signs / (factors[:, None] * np.sqrt(signs.shape[1]))).astype(np.float32)


def standard_errors(factors: np.ndarray, n_bits: int, cosine: float) -> np.ndarray:
    """Return the standard error of each code's estimate when the true similarity is ``cosine``."""
    return np.sqrt(np.maximum(1 / factors**2 - 1, 0) * (1 - cosine**2) / (n_bits - 1))


@lru_cache(maxsize=8)
def _rotation_matrix(n_components: int, seed: int) -> np.ndarray:
    n_bits = -(-n_components // 64) * 64
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((n_bits, n_components))
    )
    return (q * np.sign(np.diag(r))).T
