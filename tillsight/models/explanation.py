"""Global feature importances and per-customer Shapley values for the repurchase classifier."""

from __future__ import annotations

from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    explode,
    getbit,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from tillsight.functions.draws import SEED, uniform_hash
from tillsight.models import trees
from tillsight.operators.ordered import Following, with_window_measures
from tillsight.operators.quantiles import exact_quantiles
from tillsight.session import estimate_task_count
from tillsight.sources.schemas import CALENDAR_PREDICTORS, PREDICTORS
from tillsight.sources.schemas import HISTORY_PREDICTORS as FACTORS

# A coalition is a bit mask of the factors that use the customer's value instead of the baseline.
_NUM_COALITIONS = 2 ** len(FACTORS)

# Input rows needed to justify a task's overhead; the forest scores each row many times.
_ROWS_PER_TASK = 500

# Contributions below this are rounding noise.
_EPSILON = 1e-12


def _shapley_weights(factor_index: int) -> list[float]:
    """Return each coalition's signed Shapley weight for the factor at ``factor_index``."""
    weights = []
    for coalition in range(_NUM_COALITIONS):
        has_factor = coalition >> factor_index & 1
        num_others = coalition.bit_count() - has_factor
        weight = (
            factorial(num_others)
            * factorial(len(FACTORS) - num_others - 1)
            / factorial(len(FACTORS))
        )
        weights.append(weight if has_factor else -weight)
    return weights


def _coalition_probability(coalition: int) -> Column:
    return F.max(when(col("blend") == coalition, col("probability")))


def explain(customers: DataFrame, classifier: trees.Classifier) -> DataFrame:
    """Return the exact Shapley contribution per customer and factor, ranked by magnitude.

    The baseline is the median of each of the five history factors. Calendar features are the same
    for all customers, so they contribute nothing. The model scores all 32 coalitions of actual and
    baseline values, and a customer's contributions sum to ``probability - typical_probability``.
    """
    medians = exact_quantiles(customers, FACTORS, [0.5]).first()
    baseline = {factor: medians[factor][0] if medians else 0.0 for factor in FACTORS}
    masked_features = {
        f"blended_{factor}": when(
            getbit("blend", lit(index)) == 1, col(factor).cast("double")
        ).otherwise(baseline[factor])
        for index, factor in enumerate(FACTORS)
    }
    coalitions = (
        customers.repartition(
            estimate_task_count(customers, _ROWS_PER_TASK), "customer_id"
        )
        .withColumn("blend", explode(lit(list(range(_NUM_COALITIONS)))))
        .withColumns(masked_features)
    )
    contributions = (
        struct(
            lit(factor).alias("factor"),
            col(factor).cast("double").alias("value"),
            lit(baseline[factor]).alias("typical_value"),
            F.sum(
                lit(_shapley_weights(index))[col("blend")] * col("probability")
            ).alias("contribution"),
        )
        for index, factor in enumerate(FACTORS)
    )
    contribution = col("contribution")
    effect = (
        when(contribution > _EPSILON, "raises")
        .when(contribution < -_EPSILON, "lowers")
        .otherwise("none")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        -F.abs(contribution), "factor"
    )
    return (
        trees.with_probability(
            coalitions, classifier, [*masked_features, *CALENDAR_PREDICTORS]
        )
        .groupBy("customer_id", *FACTORS)
        .agg(
            _coalition_probability(_NUM_COALITIONS - 1).alias("probability"),
            _coalition_probability(0).alias("typical_probability"),
            array(*contributions).alias("contributions"),
        )
        .select(
            "customer_id", "probability", "typical_probability", inline("contributions")
        )
        .withColumns({"effect": effect, "position": row_number().over(rank_window)})
    )


def permutation_importances(
    holdout: DataFrame, classifier: trees.Classifier, label_col: str
) -> DataFrame:
    """Compute the increase in Brier score on holdout rows when each feature is permuted.

    Impurity importances favour high-cardinality features even if they are noise; this metric does
    not. Rows are ordered pseudo-randomly and each takes the feature value of the next row.
    ``holdout`` must be materialized.
    """
    features = struct(*PREDICTORS)
    sort_key = uniform_hash(holdout.columns, SEED + 1)
    paired = with_window_measures(holdout, [], [sort_key], lender=Following(features))
    permuted = coalesce("lender", features)
    permutations = (
        paired.repartition(estimate_task_count(holdout, _ROWS_PER_TASK), sort_key)
        .withColumn("feature", explode(lit([None, *PREDICTORS])))
        .select(
            "feature",
            label_col,
            *(
                when(col("feature") == name, permuted[name])
                .otherwise(col(name))
                .alias(name)
                for name in PREDICTORS
            ),
        )
    )
    error = col("probability") - col(label_col)
    baseline_brier = F.max(when(isnull("feature"), col("brier"))).over(
        Window.partitionBy()
    )
    rank_window = Window.orderBy(desc("brier_increase"), "feature")
    return (
        trees.with_probability(permutations, classifier)
        .groupBy("feature")
        .agg(avg(error * error).alias("brier"))
        .withColumn("brier_increase", col("brier") - baseline_brier)
        .where("feature IS NOT NULL")
        .withColumn("position", row_number().over(rank_window))
    )
