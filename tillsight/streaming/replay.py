"""Replay historical data through a streaming job for backfills or testing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, rand, when

from tillsight.errors import TillsightError
from tillsight.functions.dates import shop_time
from tillsight.functions.draws import SEED
from tillsight.session import run_concurrently
from tillsight.sources import filesystem, scratch
from tillsight.sources.tables import read_input
from tillsight.streaming.job import StreamJob

NUM_REPLAY_BATCHES = 3

# Columns used to batch rows. Other tables are split randomly, spreading duplicates across batches.
_ARRIVAL_TIME_COLUMNS = {"invoice_lines": "received_at", "campaign_contacts": "sent_at"}


def _replay_batch_id(df: DataFrame, time_col: str | None, deliveries: int) -> Column:
    """Assign replay batch IDs by equal intervals of ``time_col``, or randomly if it is None."""
    if time_col is None:
        return floor(rand(SEED) * deliveries)
    min_ts, max_ts = df.agg(F.min(time_col), F.max(time_col)).first()
    cutoffs = [
        min_ts + (max_ts - min_ts) * n / deliveries
        for n in range(1, deliveries)
        if min_ts
    ]
    cutoff_flags = (
        when(col(time_col) > shop_time(cutoff), 1).otherwise(0) for cutoff in cutoffs
    )
    return sum(cutoff_flags, lit(0))


def replay(
    job: StreamJob, data_dir: str, deliveries: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Replay the job's input tables in ``deliveries`` batches and return its result.

    The job stops after each batch and restarts from its checkpoint, as it would on a schedule.
    It reads from the ``inbox`` directory in its store, where live files can be added afterwards.
    """
    spark, inbox = job.spark, job.store.path("inbox")
    if filesystem.exists(spark, inbox):
        raise TillsightError(
            f"{inbox} already holds deliveries; replay into a new folder."
        )

    def stage_batches(name: str) -> dict[str, str]:
        df = read_input(spark, data_dir, name)
        batch_id = _replay_batch_id(df, _ARRIVAL_TIME_COLUMNS.get(name), deliveries)
        return scratch.write_partitioned(
            df, batch_id, job.store.path(f"undelivered/{name}")
        )

    staged_paths = run_concurrently(
        spark, *(partial(stage_batches, name) for name in job.inputs)
    )
    paths_by_table = dict(zip(job.inputs, staged_paths, strict=True))
    for batch_id in map(str, range(deliveries)):
        for name, batch_paths in paths_by_table.items():
            if batch_id in batch_paths:
                filesystem.make_folder(spark, f"{inbox}/{name}")
                filesystem.move(
                    spark, batch_paths[batch_id], f"{inbox}/{name}/replay-{batch_id}"
                )
        job.catch_up(inbox)
    return job.result()
