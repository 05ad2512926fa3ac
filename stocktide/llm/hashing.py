"""Hash utilities and deterministic random sampling based only on a key and a salt.

Samples are reproducible across task retries and do not depend on partitioning.
"""

import numpy as np
import xxhash


def mix(keys: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit keys."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def sort_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort unsigned 64-bit hashes, returning the sorted values and their original indices.

    Sorting values is much faster than argsort, so the indices are packed into the low bits. The result is nearly
    sorted and rarely needs correcting.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    order = np.arange(len(keys), dtype=np.uint64)
    sorted_keys = keys & ~index_mask
    order |= sorted_keys
    order.sort()
    order = np.bitwise_and(order, index_mask, out=order).view(np.int64)
    np.take(keys, order, out=sorted_keys, mode="clip")
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        correction = np.argsort(sorted_keys, kind="stable")
        order = order[correction]
        sorted_keys = sorted_keys[correction]
    return sorted_keys, order


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each value in a sorted array."""
    return np.append(True, sorted_values[1:] != sorted_values[:-1])[
        : len(sorted_values)
    ]


def factorize_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct unsigned 64-bit hashes and each input's index into them."""
    sorted_keys, order = sort_hashes(keys)
    is_run_start = run_start_mask(sorted_keys)
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_run_start) - 1
    return sorted_keys[is_run_start], inverse


def uniform(keys: np.ndarray, *salt: int | str) -> np.ndarray:
    """Sample uniformly from the open interval (0, 1) for each key. Different salts give independent samples."""
    bits = mix(keys ^ np.uint64(xxhash.xxh3_64_intdigest(repr(salt).encode())))
    return ((bits >> 12) + 0.5) / 2.0**52


def normal(keys: np.ndarray, *salt: int | str) -> np.ndarray:
    """Sample from the standard normal distribution for each key."""
    radius = np.sqrt(-2 * np.log(uniform(keys, *salt, "radius")))
    return radius * np.cos(2 * np.pi * uniform(keys, *salt, "angle"))


def sample_gamma(shapes: np.ndarray, keys: np.ndarray, *salt: int | str) -> np.ndarray:
    """Sample from a gamma distribution (scale 1, positive shape) for each key, using Marsaglia and Tsang (2000)."""
    samples = np.empty(len(keys))
    pending = np.arange(len(keys))
    attempt = 0
    while len(pending):
        offset = shapes[pending] + 2 / 3
        noise = normal(keys[pending], *salt, attempt)
        root = np.maximum(1 + noise / np.sqrt(9 * offset), 1e-100)
        cube = root * root * root
        samples[pending] = offset * cube
        log_acceptance = noise * noise / 2 + offset * (1 - cube + np.log(cube))
        pending = pending[
            np.log(uniform(keys[pending], *salt, attempt)) >= log_acceptance
        ]
        attempt += 1
    # The loop samples with shape + 1 to support shapes below 1, so rescale to the requested shape.
    return samples * uniform(keys, *salt, "shrink") ** (1 / shapes)
