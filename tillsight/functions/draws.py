"""Deterministic sampling based on a hash of each row's key.

Unlike ``rand`` and ``randomSplit``, these expressions give results that are independent of row
order, file layout and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64

SEED = 42
TEST_FRACTION = 0.25


def uniform_hash(key_cols: Sequence[str], seed: int = SEED) -> Column:
    """Hash the key columns to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(2**53)


def is_test_row(
    key_cols: Sequence[str], fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Check whether a row belongs to the test set of a train/test split."""
    return uniform_hash(key_cols, seed) < fraction


def assign_fold(key_cols: Sequence[str], num_folds: int, seed: int = SEED) -> Column:
    """Assign each key to a cross-validation fold from 0 to ``num_folds - 1``."""
    return floor(uniform_hash(key_cols, seed) * num_folds).cast("int")
