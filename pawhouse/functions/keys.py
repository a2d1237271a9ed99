"""Key expressions: null-safe matching and 64-bit content hashes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_safe_equal(left: list[Column], right: list[Column]) -> Column:
    """Conjunction of pairwise ``<=>``: NULL equals NULL, and nothing else."""
    return reduce(lambda a, b: a & b, [l.eqNullSafe(r) for l, r in zip(left, right)])


def content_hash(cols: list[Column]) -> Column:
    """A 64-bit hash of the values of ``cols``, equal for equal values in every run.

    xxhash64 skips NULL inputs, so (NULL, 5) and (5, NULL) would hash alike; a
    bit mask of which inputs are NULL is hashed along with them.
    """
    mask = reduce(
        lambda a, b: a + b,
        [F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(cols)],
    )
    return F.xxhash64(*cols, mask)
