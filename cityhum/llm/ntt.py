"""Exact pattern matching with number-theoretic transforms (NTT), vectorised over (block, window) pairs.

A block x occurs in a window y at shift d if and only if the sum of (x[i] - y[i + d]) ** 2 is zero. The squared terms
come from prefix sums, and the cross terms for all shifts come from a single convolution. Arithmetic is modulo primes,
so there is no rounding error. Each array holds one sequence per column.
"""

import numpy as np

# (prime, primitive root) pairs. Each prime is below 2 ** 32 and has the form k * 2 ** 27 + 1.
PRIMES = ((3892314113, 3), (3489660929, 3), (3221225473, 5))
MAX_WINDOW_SIZE = 2**27


def _reduce_mod(values: np.ndarray, prime: int) -> np.ndarray:
    # In NumPy, floor division by a constant is several times faster than the modulo operator.
    return values - values // prime * prime


def transform(values: np.ndarray, root: int, prime: int) -> np.ndarray:
    """Compute the NTT of each column. `root` must be a root of unity whose order equals the number of rows."""
    size = len(values)
    twiddles = np.ones(1, np.uint64)
    while len(twiddles) < size // 2:
        twiddles = np.concatenate(
            [twiddles, _reduce_mod(twiddles * pow(root, len(twiddles), prime), prime)]
        )
    spectrum = values.reshape(1, -1)
    while len(spectrum) < size:
        even, odd = np.hsplit(spectrum, 2)
        odd = _reduce_mod(odd * twiddles[:: size // (2 * len(spectrum)), None], prime)
        spectrum = np.concatenate([even + odd, even + prime - odd])
        # Unsigned subtraction wraps around for values below the prime, so the minimum is always the reduced value.
        np.minimum(spectrum, spectrum - prime, out=spectrum)
    return spectrum


def squared_differences(
    blocks: np.ndarray, windows: np.ndarray, prime: int, generator: int
) -> np.ndarray:
    """Return the sums of squared differences modulo `prime`, one row per shift at which a block fits its window."""
    size = 1 << (len(windows) - 1).bit_length()
    root = pow(generator, (prime - 1) // size, prime)
    inv_root = pow(root, -1, prime)

    def pad_and_transform(values: np.ndarray, base: int) -> np.ndarray:
        padded = np.zeros((size, values.shape[1]), np.uint64)
        padded[: len(values)] = values
        return transform(padded, base, prime)

    blocks, windows = (
        _reduce_mod(values.astype(np.uint64), prime) for values in (blocks, windows)
    )
    cross_terms = transform(
        _reduce_mod(
            pad_and_transform(blocks, inv_root) * pad_and_transform(windows, root),
            prime,
        ),
        inv_root,
        prime,
    )
    cross_terms = _reduce_mod(
        cross_terms[: len(windows) - len(blocks) + 1]
        * (-2 * pow(size, -1, prime) % prime),
        prime,
    )
    prefix_sums = np.zeros((len(windows) + 1, windows.shape[1]), np.uint64)
    np.cumsum(_reduce_mod(windows * windows, prime), axis=0, out=prefix_sums[1:])
    squares = (
        prefix_sums[len(blocks) :]
        - prefix_sums[: -len(blocks)]
        + _reduce_mod(blocks * blocks, prime).sum(axis=0)
    )
    return _reduce_mod(squares + cross_terms, prime)


def find_occurrences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a mask of where each block matches its window, one row per shift. Values must be between 0 and 2 ** 32.

    To rule out false positives, zero sums are rechecked with more primes until their product exceeds any possible sum.
    """
    if len(windows) > MAX_WINDOW_SIZE:
        raise ValueError(f"A window holds at most {MAX_WINDOW_SIZE} values")
    max_sums = (
        len(blocks)
        * np.ptp(np.concatenate([blocks, windows]), axis=0).astype(float) ** 2
    )
    matches = np.ones((len(windows) - len(blocks) + 1, blocks.shape[1]), bool)
    unverified = np.arange(blocks.shape[1])
    modulus = 1
    for prime, generator in PRIMES:
        if len(unverified):
            matches[:, unverified] &= (
                squared_differences(
                    blocks[:, unverified], windows[:, unverified], prime, generator
                )
                == 0
            )
            modulus *= prime
            unverified = np.flatnonzero(matches.any(axis=0) & (max_sums >= modulus / 2))
    return matches
