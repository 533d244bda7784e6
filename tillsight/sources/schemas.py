"""Input table schemas and column lists shared across stages."""

from __future__ import annotations

from collections.abc import Mapping

INVOICE_LINE_SCHEMA = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_date": "timestamp_ntz",
    "unit_price": "decimal(18,3)",
    "customer_id": "bigint",
    "country": "string",
}

SALE_SCHEMA = {
    **INVOICE_LINE_SCHEMA,
    "year": "int",
    "month": "int",
    "day": "int",
    "day_of_week": "int",
    "hour": "int",
    "total_price": "decimal(38,3)",
    "is_return": "int",
}

# Customer features used for segmentation, and their scaled counterparts.
FEATURES = (
    "recency",
    "frequency",
    "monetary",
    "total_items",
    "unique_products",
    "avg_purchase_value",
    "avg_items_per_purchase",
)
SCALED_FEATURES = tuple(f"z_{feature}" for feature in FEATURES)

# Input features shared by both purchase models.
HISTORY_PREDICTORS = (
    "days_since_prev_purchase",
    "prev_quantity",
    "prev_total_price",
    "prev_unique_products",
    "purchase_count",
)
CALENDAR_PREDICTORS = ("day_of_week", "month", "is_weekend")
PREDICTORS = HISTORY_PREDICTORS + CALENDAR_PREDICTORS

PURCHASE_KEY = ("customer_id", "invoice_date")

INPUT_SCHEMAS = {
    "invoice_lines": {**INVOICE_LINE_SCHEMA, "received_at": "timestamp_ntz"},
    "export_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "scoring_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "days_since_prev_purchase": "bigint",
        "prev_quantity": "bigint",
        "prev_total_price": "double",
        "prev_unique_products": "bigint",
        "purchase_count": "bigint",
        "day_name": "string",
        "month_name": "string",
    },
    "score_log": {
        "score_id": "bigint",
        "customer_id": "bigint",
        "scored_at": "timestamp_ntz",
        "model_version": "string",
        "probability": "double",
        "predicted_value": "double",
    },
    "campaign_contacts": {
        "contact_id": "bigint",
        "campaign_id": "bigint",
        "customer_id": "bigint",
        "sent_at": "timestamp_ntz",
    },
    "campaign_holdouts": {
        "holdout_id": "bigint",
        "campaign_id": "bigint",
        "customer_id": "bigint",
        "held_at": "timestamp_ntz",
    },
    "campaigns": {
        "campaign_id": "bigint",
        "cluster_id": "bigint",
        "cost": "double",
        "conversion_pct": "double",
        "customers_reached": "bigint",
    },
    "feature_scaler": {
        "feature": "string",
        "mean_value": "double",
        "scale_value": "double",
    },
    "segment_centres": {
        "cluster_id": "bigint",
        **dict.fromkeys(SCALED_FEATURES, "double"),
    },
    "playbook_actions": {
        "strategy": "string",
        "action_no": "int",
        "action_text": "string",
    },
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
