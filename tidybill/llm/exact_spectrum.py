"""Eigenvalues and eigenvectors of a symmetric integer matrix without negative eigenvalues, from exact arithmetic.

The characteristic polynomial is found modulo many primes and joined by Chinese remaindering. All its roots are real, so the
signs of its shifted coefficients count the roots above any point, and bisection isolates them as finely as wanted.
"""

from __future__ import annotations

from math import comb, isqrt

import numpy as np

#: Bits of the trace below which a root is not refined, and fractional bits of eigenvectors.
ROOT_BITS, VECTOR_BITS = 120, 320


def _primes(bits: int) -> list[int]:
    """Primes below 2**31 whose product has more than ``bits`` bits."""
    sieve = np.ones(46_341, bool)
    for i in range(2, 216):
        sieve[i * i::i] &= not sieve[i]
    small = np.flatnonzero(sieve)[2:]
    found, p = [], 2**31 - 1
    while 30 * len(found) <= bits:
        if (p % small).all():
            found.append(p)
        p -= 2
    return found


def _inverse(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    return np.array([pow(int(v), -1, int(p)) if v else 0 for v, p in zip(values, primes, strict=True)], np.int64)


def _modular_polynomials(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients (constant first) of det(x - matrix) modulo each prime, by reduction to Hessenberg form."""
    size, each, p = len(matrix), np.arange(len(primes)), primes[:, None]
    h = np.stack([(matrix % int(q)).astype(np.int64) for q in primes])
    for k in range(size - 2):
        pivot = k + 1 + np.argmax(h[:, k + 1:, k] != 0, axis=1)
        h[each, k + 1], h[each, pivot] = h[each, pivot], h[each, k + 1]
        h[each, :, k + 1], h[each, :, pivot] = h[each, :, pivot], h[each, :, k + 1]
        factor = h[:, k + 2:, k] * _inverse(h[:, k + 1, k], primes)[:, None] % p
        h[:, k + 2:] = (h[:, k + 2:] - factor[:, :, None] * h[:, k + 1][:, None] % p[:, None]) % p[:, None]
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factor[:, None] % p[:, None]).sum(axis=2)) % p
    found = np.zeros((size + 1, len(primes), size + 1), np.int64)
    found[0, :, 0] = 1
    for k in range(size):
        found[k + 1, :, 1:] = found[k, :, :-1]
        found[k + 1] = (found[k + 1] - h[:, k, k, None] * found[k]) % p
        below = np.ones(len(primes), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % primes
            found[k + 1] = (found[k + 1] - (below * h[:, i, k] % primes)[:, None] * found[i]) % p
    return found[size]


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), constant first, for a symmetric matrix without negative eigenvalues."""
    size, trace = len(matrix), int(np.trace(matrix))
    # The k-th coefficient is largest when all eigenvalues are equal.
    bits = max(comb(size, k).bit_length() + k * (trace // size + 1).bit_length() for k in range(size + 1)) + 2
    primes = _primes(bits)
    rests = _modular_polynomials(matrix, np.array(primes, np.int64))
    found, product = [0] * (size + 1), 1
    for p, rest in zip(primes, rests.tolist(), strict=True):
        step = pow(product, -1, p)
        found = [f + product * ((r - f) * step % p) for f, r in zip(found, rest, strict=True)]
        product *= p
    return [f - product if 2 * f > product else f for f in found]


def _above(polynomial: list[int], point: int) -> int:
    """How many roots lie above ``point``: the changes of sign of the coefficients at x + point."""
    c = polynomial[:]
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += point * c[j + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> tuple[list[int], int]:
    """The ``count`` largest positive roots, repeated ones repeated, as multiples of 2**-shift, and the shift."""
    degree, trace = len(polynomial) - 1, -polynomial[-2]
    shift = max(0, ROOT_BITS - trace.bit_length())
    scaled = [c << shift * (degree - i) for i, c in enumerate(polynomial)]
    positive = degree - next(i for i, c in enumerate(polynomial) if c)
    known, roots = {0: positive, (trace << shift) + 1: 0}, []
    for i in range(min(count, positive)):
        low, high = max(x for x, n in known.items() if n > i), min(x for x, n in known.items() if n <= i)
        alone = False
        while high - low > 1:
            middle = (low + high) // 2
            if not alone:
                known[middle] = _above(scaled, middle)
                right = known[middle] > i
                low, high = (middle, high) if right else (low, middle)
                alone = known[low] - known[high] == 1
                sign = i % 2
            else:  # The polynomial changes its sign at a single root only.
                value = 0
                for c in reversed(scaled):
                    value = value * middle + c
                low, high = (middle, high) if value and (value < 0) != sign else (low, middle)
        roots.append(high)
    return roots, shift


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solves matrix * x = right in fixed point with VECTOR_BITS fractional bits; a zero pivot counts as the least step."""
    a, size = np.c_[matrix, right], len(matrix)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or 1
        factor = (a[k + 1:, k] << VECTOR_BITS) // a[k, k]
        a[k + 1:, k:] -= factor[:, None] * a[k, k:] >> VECTOR_BITS
    x = np.zeros(size, object)
    for k in range(size - 1, -1, -1):
        x[k] = (a[k, size] - ((a[k, k + 1:size] * x[k + 1:]).sum() >> VECTOR_BITS) << VECTOR_BITS) // a[k, k]
    return x


def _unit(vector: np.ndarray) -> np.ndarray:
    """The vector in length one, in fixed point."""
    size = int(np.abs(vector).max()).bit_length()
    vector = np.array([int(v) << VECTOR_BITS >> size for v in vector], object)
    return (vector << VECTOR_BITS) // isqrt(int((vector * vector).sum()))


def principal_axes(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest positive eigenvalues, falling, and their unit eigenvectors as columns, both exact to double precision.

    ``matrix`` holds Python integers. The time grows with the fourth power of its size; hundreds of rows are the limit.
    """
    size, trace = len(matrix), int(np.trace(matrix))
    if not trace:
        return np.zeros(0), np.zeros((size, 0))
    roots, shift = largest_roots(characteristic_polynomial(matrix), count)
    scaled, axes = (matrix << VECTOR_BITS) // trace, []
    for i, root in enumerate(roots):
        moved = scaled.copy()
        moved[np.diag_indices(size)] -= (root << VECTOR_BITS >> shift) // trace
        axis = _unit(np.array([(7 * j * j + 3 * i * j) % 101 + 1 for j in range(size)], object))
        for _ in range(2):
            axis = _unit(_solve(moved, axis))
            # Equal eigenvalues share a space; each of their axes must differ from those before.
            for other in axes:
                axis = axis - (other * ((axis * other).sum() >> VECTOR_BITS) >> VECTOR_BITS)
            axis = _unit(axis)
        axes.append(axis)
    double = lambda values, bits: np.array([int(v) / (1 << bits) for v in values])
    found = np.stack([double(a, VECTOR_BITS) for a in axes], axis=1)
    return double(roots, shift), found * np.where(found[np.abs(found).argmax(axis=0), np.arange(len(axes))] < 0, -1, 1)
