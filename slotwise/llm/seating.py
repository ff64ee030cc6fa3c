"""Seats of a Chinese restaurant with discount, drawn for many dishes at once.

Random numbers are a fixed function of a dish's key, so every task that seats the same dish under
the same conditions gets the same tables, wherever it runs and however often it is repeated.
"""

from __future__ import annotations

import numpy as np

STRIDE = 0x9E3779B97F4A7C15


def scramble(keys: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit values (the finaliser of SplitMix64)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def uniform(keys: np.ndarray, draw: int) -> np.ndarray:
    """Numbers in (0, 1), one for each key and number of the draw."""
    return ((scramble(keys + np.uint64(draw * STRIDE % 2**64)) >> np.uint64(11)) + 0.5) / float(1 << 53)


def binomial(drawn: np.ndarray, trials: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Binomial numbers of small spread, by inversion of uniform ones."""
    rare = np.minimum(chance, 1 - chance)
    mass = (1 - rare) ** trials
    total, count = mass.copy(), np.zeros(len(drawn))
    for i in range(int(trials.max(initial=0))):
        above = drawn > total
        if not above.any():
            break
        count += above
        mass *= np.maximum(trials - i, 0) / (i + 1) * rare / (1 - rare)
        total += mass
    count = np.minimum(count, trials)
    return np.where(chance > 0.5, trials - count, count)


def draw_tables(keys: np.ndarray, customers: np.ndarray, weight: np.ndarray, growth: np.ndarray,
                discount: float, parties: bool = True) -> np.ndarray:
    """Number of tables at which the ``customers`` of each dish sit.

    They come in one after another.  With n of them at t tables, the next one joins a table with
    weight n - discount * t and opens one with ``weight + growth * t``.  From the 32nd on they come
    in parties that are small beside those seated, with one chance for the whole party; how many
    tables it opens is then binomial (by its normal approximation where the spread is wide).  So even a dish with
    millions of customers takes a few hundred steps.  Without ``parties`` all customers come one by one.
    """
    order = np.argsort(-customers, kind="stable")
    keys, customers, weight, growth = (x[order] for x in (keys, customers, weight, growth))
    tables = np.minimum(customers, 1).astype(float)
    seated, step = 1, 0
    # Dishes are in order of their customers, so those with any left to seat come first.
    while n := int(np.searchsorted(-customers, -seated)):
        t, step = tables[:n], step + 3
        size = 1 + seated // 32 if parties else 1
        party = np.minimum(size, customers[:n] - seated)
        opens = weight[:n] + growth[:n] * t
        chance = opens / (opens + seated + (party - 1) / 2 - discount * t)  # halfway through
        drawn = uniform(keys[:n], step)
        if size == 1:
            t += drawn < chance
        else:
            mean = party * chance
            spread = np.sqrt(mean * (1 - chance))
            normal = np.sqrt(-2 * np.log(uniform(keys[:n], step + 1))) * np.cos(2 * np.pi * uniform(keys[:n], step + 2))
            opened = np.clip(np.floor(mean + spread * normal + drawn), 0, party)
            few = np.flatnonzero(spread < 2)
            opened[few] = binomial(drawn[few], party[few], chance[few])
            t += opened
        seated += size
    result = np.empty(len(tables), np.int64)
    result[order] = tables
    return result
