"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillsight.functions.draws import SEED
from tillsight.operators.ordered import Following, Previous, with_window_measures
from tillsight.session import get_broadcast_row_limit, get_parallelism, task_rows
from tillsight.sources.scratch import materialize

BROADCAST_TEXT_BYTES = 64 * 2**20

# Caps the number of salted keys. Any key past the cap has under a quarter of an average task's rows.
HOT_KEYS_PER_TASK = 4
SAMPLES_PER_SALT = 32


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "semi", "anti"] = "inner",
    costly_facts: bool = False,
) -> DataFrame:
    """Join ``facts`` with a narrow lookup table that has one or a few rows per join key.

    The lookup is broadcast if its measured size is small enough. Otherwise both sides are
    shuffled, with hot keys salted across several tasks and their lookup rows replicated per salt.
    Detecting hot keys takes an extra scan, so set ``costly_facts`` to materialize ``facts``
    instead of computing it twice. ``lookup`` should already be materialized.
    """
    keys = list(keys)
    if _is_broadcastable(lookup):
        return facts.join(broadcast(lookup), keys, how)

    if costly_facts:
        facts = materialize(facts)
    hot_keys = broadcast(_estimate_hot_key_salts(facts, keys))
    n_salts = coalesce("_salts", lit(1))
    # Hashing the partition ID spreads duplicate rows and, unlike a random salt, is stable on retry.
    row_hash = xxhash64(spark_partition_id(), *facts.columns)
    salted = facts.join(hot_keys, keys, "left").withColumn(
        "_salt", pmod(row_hash, n_salts)
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _is_broadcastable(lookup: DataFrame) -> bool:
    text_cols = (name for name, dtype in lookup.dtypes if dtype in ("string", "binary"))
    n_rows, *sizes = lookup.agg(
        count("*"), *(F.sum(octet_length(c)) for c in text_cols)
    ).first()
    text_bytes = sum(size or 0 for size in sizes)
    return (
        n_rows <= get_broadcast_row_limit(lookup.sparkSession)
        and text_bytes <= BROADCAST_TEXT_BYTES
    )


def _estimate_hot_key_salts(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Estimate salt counts for the most frequent keys, up to ``HOT_KEYS_PER_TASK`` per task."""
    spark = facts.sparkSession
    samples_per_salt = min(SAMPLES_PER_SALT, task_rows(spark))
    n_salts = ceil(count("*") / samples_per_salt)
    return materialize(
        facts.select(*keys)
        .sample(samples_per_salt / task_rows(spark), SEED)
        .groupBy(*keys)
        .agg(least(n_salts, lit(get_parallelism(spark))).alias("_salts"))
        .where("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(HOT_KEYS_PER_TASK * get_parallelism(spark))
    )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
    direction: Literal["before", "at_or_before", "after"],
) -> DataFrame:
    """Join each row to its key's nearest event in ``direction``, with nulls if there is none.

    ``events`` must be unique by key and time, and share no non-key column names with ``df``. Both
    sides are unioned and ordered by time, so the work is linear, whereas a range join would pair
    every row of a hot key with every one of its events.
    """
    event_cols = [column for column in events.columns if column not in keys]
    events_first = direction != "before"
    timeline = df.withColumn("_late", lit(events_first)).unionByName(
        events.select(
            *keys,
            col(event_time_col).alias(time_col),
            lit(not events_first).alias("_late"),
            struct(*event_cols).alias("_event"),
        ),
        allowMissingColumns=True,
    )
    nearest = Following("_event") if direction == "after" else Previous("_event")
    # The hash tiebreaker lets many rows with the same key and timestamp be split across slices.
    sort_keys = [time_col, "_late", xxhash64(*df.columns)]
    return (
        with_window_measures(materialize(timeline), keys, sort_keys, nearest=nearest)
        .where(col("_event").isNull())
        .select(*df.columns, "nearest.*")
    )
