"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled, concatenated, repeated if needed, and split into fixed-size
blocks. Slot ``i`` of the mix maps to the golden-ratio point ``i * 0.618... mod 1`` and receives
the next block of the source whose share of the unit interval contains that point. Any contiguous
range of slots therefore matches each source's share to within a few blocks. No table is collected
to the driver, not even the table of sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillsight.functions.draws import SEED
from tillsight.llm import groups
from tillsight.operators.joins import lookup_join
from tillsight.operators.ordered import RunningSum, with_window_measures
from tillsight.session import get_parallelism
from tillsight.sources.scratch import materialize

MAX_EPOCHS = 3
BLOCK_SIZE = 2048

_SLOTS_PER_TASK = 100_000


def count_words(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def measure_documents(docs: DataFrame, size: Column) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``row_key`` and a unique ``entry`` id.

    ``size`` may count words or tokens; null counts as 0. Rows with null or duplicate ids are
    kept, and a null source is treated as a separate source.
    """
    entries = docs.select(
        "doc_id",
        "source",
        coalesce(size.cast("long"), lit(0)).alias("size"),
        _row_key(docs),
    )
    return groups.numbered(entries, "entry")


def assign_cyclic_weights(entries: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, ordered by name with null last."""
    sources = materialize(entries.select("source", _source_key()).distinct())
    ranked = with_window_measures(sources, [], ["source_key"], rank=RunningSum(lit(1)))
    weight_idx = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select("source", get(lit(list(weights)), weight_idx).alias("weight"))


def compute_source_targets(
    entries: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Compute the ``source_size`` and ``target`` size of each ``source``.

    A budget of ``share`` times the total size is allocated by weight. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed by weight until no
    target exceeds its cap. A source without a positive weight gets a target of 0.
    """
    source_weights = weights.groupBy(_source_key()).agg(F.sum("weight").alias("weight"))
    sources = materialize(
        entries.groupBy("source", _source_key())
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source_key", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    cap = max_epochs * col("source_size")
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (scale * weight >= cap)
        remaining = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        new_scale = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if new_scale is None or new_scale <= scale:
            target = least(scale * weight, cap).alias("target")
            return sources.select("source", "source_size", target)
        scale = new_scale


def schedule_blocks(targets: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Assign each ``slot`` a ``source`` and a ``block`` index within that source.

    Points come from the Fibonacci lattice, the integer form of the golden-ratio sequence. They
    cover every lattice cell exactly once, so each source gets exactly the blocks its target
    needs. Points beyond the last source's interval leave their slot numbers unused.
    """
    spark = targets.sparkSession
    num_blocks = ceil(F.round("target") / block_size).alias("blocks")
    sources = materialize(
        targets.select("source", _source_key(), num_blocks).where("blocks > 0")
    )
    running_sums = {"rank": RunningSum(lit(1)), "end": RunningSum("blocks")}
    intervals = materialize(
        with_window_measures(sources, [], ["source_key"], **running_sums)
    )
    total_blocks = intervals.agg(F.max("end")).first()[0] or 0
    step, num_cells = 1, 2
    while num_cells < total_blocks:
        step, num_cells = num_cells, step + num_cells

    def range_bucket(position_col: str) -> Column:
        return floor(col(position_col) / num_cells * get_parallelism(spark))

    point = (col("id").cast("decimal(19,0)") * step % num_cells).cast("long")
    num_partitions = min(num_cells // _SLOTS_PER_TASK + 1, get_parallelism(spark))
    slots = (
        spark.range(0, num_cells, 1, num_partitions)
        .select(point, "id")
        .toDF("point", "slot")
    )
    # A slot's source rank is the number of intervals that start at or before its point.
    starts = intervals.select((col("end") - col("blocks")).alias("point"))
    points = slots.where(col("point") < total_blocks).unionByName(
        starts, allowMissingColumns=True
    )
    is_start = isnull("slot").cast("long")
    start_counts = groups.running_total(
        points, "rank", is_start, [], range_bucket("point"), ["point", "slot"]
    )
    assigned = materialize(start_counts.where(isnotnull("slot")).select("slot", "rank"))
    ranked = groups.running_total(
        assigned, "block", lit(1), ["rank"], range_bucket("slot"), ["slot"]
    )
    schedule = lookup_join(
        ranked, intervals.select("rank", "source"), ["rank"], costly_facts=True
    )
    return schedule.select("slot", "source", "block")


def mix(
    entries: DataFrame,
    targets: DataFrame,
    block_size: int = BLOCK_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Mix entries to their source targets and return the resulting spans.

    A span places ``length`` units of an entry, from ``start``, at ``offset`` in a ``slot``.
    Each source contributes its rounded target; only its last document and block may be partial.
    Every ``epoch`` of a source is reshuffled by row hash, so results are deterministic. Entries
    of size 0 have no spans, and empty input gives empty output.
    """
    quotas = targets.select(
        _source_key(), "source_size", F.round("target").cast("long")
    )
    quotas = quotas.toDF("source_key", "source_size", "quota").where("quota > 0")
    non_empty = entries.where("size > 0").withColumn("source_key", _source_key())
    epoch_entries = (
        lookup_join(non_empty, quotas, ["source_key"])
        .withColumn("epoch", explode(expr("sequence(0, (quota - 1) DIV source_size)")))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "row_key"))
    )
    buckets_per_epoch = get_parallelism(entries.sparkSession)
    bucket = col("epoch") * buckets_per_epoch + pmod("draw", lit(buckets_per_epoch))
    with_offsets = groups.running_total(
        epoch_entries, "begin", col("size"), ["source_key"], bucket, ["draw", "entry"]
    )
    block_ids = expr(
        f"sequence(begin DIV {block_size:d}, (end - 1) DIV {block_size:d})"
    )
    spans = (
        with_offsets.where("begin < quota")
        .withColumn("end", least(col("begin") + col("size"), "quota"))
        .withColumn("block", explode(block_ids))
    )
    slots = schedule_blocks(targets, block_size).select(_source_key(), "block", "slot")
    block_begin = col("block") * block_size
    span_begin = greatest("begin", block_begin)
    return spans.join(slots, ["source_key", "block"]).select(
        "slot",
        (span_begin - block_begin).alias("offset"),
        *entries.columns,
        "epoch",
        (span_begin - col("begin")).alias("start"),
        (least("end", block_begin + block_size) - span_begin).alias("length"),
    )


def compute_usage(
    entries: DataFrame, targets: DataFrame, spans: DataFrame
) -> DataFrame:
    """Return each entry with its source's size and target and the units ``taken`` by the mix."""
    usage = spans.groupBy("entry").agg(F.sum("length").alias("taken"))
    keyed_targets = targets.select(_source_key(), "source_size", "target")
    return (
        lookup_join(
            entries.withColumn("source_key", _source_key()),
            keyed_targets,
            ["source_key"],
        )
        .join(usage, "entry", "left")
        .fillna(0, ["taken"])
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def select_mixed_documents(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each original document row once per epoch that uses at least half of it."""
    repeat_counts = (
        spans.groupBy("row_key", "entry", "size", "epoch")
        .agg(F.sum("length").alias("taken"))
        .where("2 * taken >= size")
        .groupBy("row_key")
        .agg(count("*").alias("times"))
    )
    return (
        docs.select(_row_key(docs), struct("*").alias("row"))
        .dropDuplicates(["row_key"])
        .join(repeat_counts, "row_key")
        .select("row", explode(sequence(lit(1), "times")))
        .select("row.*")
    )


def _source_key() -> Column:
    """Return a non-null join key that preserves the sort order of ``source``, with null last."""
    return coalesce(concat(lit("0"), "source"), lit("1")).alias("source_key")


def _row_key(docs: DataFrame) -> Column:
    return concat_ws(":", "doc_id", F.hex(groups.row_hash(docs))).alias("row_key")
