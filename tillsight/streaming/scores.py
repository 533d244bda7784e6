"""Streaming jobs that score incoming requests and monitor served scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, when

from tillsight.functions import rules
from tillsight.functions.dates import to_calendar_date
from tillsight.models.purchase import PurchaseModels
from tillsight.operators.requests import with_predictors
from tillsight.session import run_concurrently
from tillsight.sources.batches import AppendTable, KeyedTable
from tillsight.sources.schemas import INPUT_SCHEMAS
from tillsight.sources.scratch import materialize
from tillsight.sources.store import Store
from tillsight.streaming.job import Flow, StreamJob, deduplicate_stream

_SCORE_SCHEMA = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "probability": "double",
    "predicted_value": "double",
    "expected_value": "double",
    "band": "string",
}

_BAND_COUNTS_SCHEMA = {
    "score_day": "date",
    "model_version": "string",
    "n_faulty": "bigint",
    "n_low": "bigint",
    "n_moderate": "bigint",
    "n_high": "bigint",
    "mean_probability": "double",
}


class RequestScoring(StreamJob):
    """Scores each valid request exactly once and quarantines invalid requests."""

    inputs = ("scoring_requests",)

    def __init__(self, store: Store, models: PurchaseModels) -> None:
        super().__init__(store)
        self.models = models
        self.scores = AppendTable(store, "live_scores", _SCORE_SCHEMA)
        self.quarantine = AppendTable(
            store, "invalid_requests", INPUT_SCHEMAS["scoring_requests"]
        )

    def flows(self, requests: DataFrame) -> list[Flow]:
        return [
            Flow(
                "request_scoring",
                deduplicate_stream(requests, ["request_id"]),
                self.store_batch,
            )
        ]

    def store_batch(self, requests: DataFrame, batch_id: int) -> None:
        """Score a micro-batch of deduplicated requests and quarantine the invalid ones."""
        encoded = with_predictors(materialize(requests))
        run_concurrently(
            self.spark,
            lambda: self.scores.add(
                self.models.score(encoded.where("is_valid")), batch_id
            ),
            lambda: self.quarantine.add(encoded.where("NOT is_valid"), batch_id),
        )

    def result(self) -> DataFrame:
        return self.scores.read()


class BandMonitor(StreamJob):
    """Maintains daily counts of propensity bands and invalid scores per model version."""

    inputs = ("score_log",)

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        self.mix = KeyedTable(
            store, "band_mix", _BAND_COUNTS_SCHEMA, ["score_day", "model_version"]
        )

    def flows(self, score_log: DataFrame) -> list[Flow]:
        scores = score_log.select(
            "score_id", "scored_at", "model_version", "probability"
        )
        valid_probability = when(
            rules.is_probability(col("probability")), col("probability")
        )
        band = rules.propensity_band(valid_probability)
        band_counts = (
            deduplicate_stream(scores, ["score_id"])
            .groupBy(to_calendar_date("scored_at").alias("score_day"), "model_version")
            .agg(
                count_if(valid_probability.isNull()).alias("n_faulty"),
                *(
                    count_if(band == name).alias(f"n_{name.lower()}")
                    for name in rules.BAND_STRATEGIES
                ),
                avg(valid_probability).alias("mean_probability"),
            )
        )
        return [Flow("band_monitor", band_counts, self.mix.upsert, "update")]

    def result(self) -> DataFrame:
        return self.mix.read()
