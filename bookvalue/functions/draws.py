"""Deterministic pseudo-random values derived from a hash of the row key.

``rand`` and ``randn`` depend on a row's position in its partition. These values are stable across
runs, row reordering, task retries and added rows. Different salts give independent values.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from bookvalue.functions.numeric import ColumnOrName


def random_sort_key(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Return a seeded 64-bit hash that sorts keys in pseudo-random order."""
    return xxhash64(lit(f"{salt}:{seed}"), key)


def random_group(key: ColumnOrName, seed: int, salt: str, n_groups: int) -> Column:
    """Assign each key uniformly to a group from 0 to ``n_groups - 1``."""
    return pmod(random_sort_key(key, seed, salt), lit(n_groups)).cast("int")


def uniform(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Sample uniformly from [0, 1), using 53 hash bits to match the precision of a double."""
    return shiftrightunsigned(random_sort_key(key, seed, salt), 11) / 2.0**53


def standard_normal(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * log(1 - uniform(key, seed, f"{salt} radius")))
    return radius * cos(math.tau * uniform(key, seed, f"{salt} angle"))
