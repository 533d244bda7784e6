"""Streaming ingestion and cleaning of raw CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from tillsight.functions.columns import union_by_name
from tillsight.functions.numbers import money_or_zero
from tillsight.operators import cleaning
from tillsight.session import run_concurrently
from tillsight.sources import csv_files
from tillsight.sources.batches import AppendTable
from tillsight.sources.schemas import INPUT_SCHEMAS, SALE_SCHEMA, to_ddl
from tillsight.sources.store import Store
from tillsight.streaming.job import Flow, StreamJob, deduplicate_stream

_POSITION_SCHEMA = {"file_name": "string", "line_no": "bigint"}
_OUTCOME_COUNT_COLUMNS = (
    "n_skipped",
    "n_rejected",
    "n_dropped",
    "n_returns",
    "n_sales",
)


class FileIngestion(StreamJob):
    """Routes incoming lines to the sales, returns or quarantine table exactly once.

    ``*.parquet`` files in the inbox contain numbered lines, deduplicated by file name and line
    number. Any other file is read once as CSV text and identified by its path within the inbox.
    """

    inputs = ("export_lines",)

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        quarantine_schema = {**INPUT_SCHEMAS["export_lines"], "reason": "string"}
        discarded_schema = {
            "file_name": "string",
            "n_skipped": "bigint",
            "n_dropped": "bigint",
        }
        self.sales = AppendTable(
            store, "live_sales", {**SALE_SCHEMA, **_POSITION_SCHEMA}
        )
        self.returns = AppendTable(
            store, "live_returns", {**SALE_SCHEMA, **_POSITION_SCHEMA}
        )
        self.quarantine = AppendTable(store, "live_quarantine", quarantine_schema)
        self.discarded = AppendTable(store, "discarded_lines", discarded_schema)

    def flows(self, lines: DataFrame) -> list[Flow]:
        return [Flow("file_ingestion", csv_files.parse_lines(lines), self.store_batch)]

    def store_batch(self, parsed: DataFrame, batch_id: int) -> None:
        """Append a micro-batch of parsed lines to their target tables."""
        parsed = csv_files.numbered(parsed)
        valid_lines = csv_files.select_valid_lines(parsed, *_POSITION_SCHEMA)
        is_dropped = ~col("is_skipped") & ~cleaning.classify_line().isin(
            "sale", "return"
        )
        discarded_counts = (
            parsed.where("reason IS NULL")
            .groupBy("file_name")
            .agg(
                count_if("is_skipped").alias("n_skipped"),
                count_if(is_dropped).alias("n_dropped"),
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.sales.add(
                cleaning.sales(valid_lines, *_POSITION_SCHEMA), batch_id
            ),
            lambda: self.returns.add(
                cleaning.returns(valid_lines, *_POSITION_SCHEMA), batch_id
            ),
            lambda: self.quarantine.add(
                csv_files.select_rejected_lines(parsed), batch_id
            ),
            lambda: self.discarded.add(discarded_counts, batch_id),
        )

    def result(self) -> DataFrame:
        """Return line counts by outcome and ingested sales revenue for each file."""
        outcome_dfs = (
            self.discarded.read(),
            self.quarantine.read().select("file_name", lit(1).alias("n_rejected")),
            self.returns.read().select("file_name", lit(1).alias("n_returns")),
            self.sales.read().select(
                "file_name", lit(1).alias("n_sales"), "total_price"
            ),
        )
        return (
            union_by_name(outcome_dfs)
            .groupBy("file_name")
            .agg(
                *(
                    zeroifnull(F.sum(column)).alias(column)
                    for column in _OUTCOME_COUNT_COLUMNS
                ),
                money_or_zero(F.sum("total_price")).alias("revenue"),
            )
        )

    def _read(self, folder: str, table_name: str) -> DataFrame:
        reader = self._arrivals(folder).schema(to_ddl(INPUT_SCHEMAS[table_name]))
        parquet_lines = deduplicate_stream(
            reader.parquet(folder, pathGlobFilter="*.parquet"), list(_POSITION_SCHEMA)
        )
        is_text = ~col("_metadata.file_name").endswith(".parquet")
        text_lines = csv_files.extract_text_lines(
            self._arrivals(folder).text(folder).where(is_text), folder
        )
        return parquet_lines.unionByName(text_lines, allowMissingColumns=True)
