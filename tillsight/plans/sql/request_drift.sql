WITH sides AS (
    SELECT 1 AS learned, * FROM {repurchase_training_set}
    UNION ALL BY NAME
    SELECT 0 AS learned, * FROM {encode_scoring_requests} WHERE is_valid
), figures AS (
    SELECT *
    FROM (
        SELECT
            learned,
            COLUMNS([
                'days_since_prev_purchase', 'prev_quantity', 'prev_total_price',
                'prev_unique_products', 'purchase_count', 'day_of_week', 'month', 'is_weekend'
            ])::DOUBLE
        FROM sides
    ) UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (learned))))
), gaps AS (
    SELECT
        *,
        sum(learned) OVER so_far / nullif(sum(learned) OVER whole, 0)
            - sum(1 - learned) OVER so_far / nullif(sum(1 - learned) OVER whole, 0) AS gap
    FROM figures
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
)
SELECT
    feature,
    count(*) FILTER (learned = 1) AS n_training,
    count(*) FILTER (learned = 0) AS n_requests,
    avg(value) FILTER (learned = 1) AS training_mean,
    avg(value) FILTER (learned = 0) AS request_mean,
    max(abs(gap)) AS max_gap
FROM unnest([
    'days_since_prev_purchase', 'prev_quantity', 'prev_total_price',
    'prev_unique_products', 'purchase_count', 'day_of_week', 'month', 'is_weekend'
]) AS features (feature)
LEFT JOIN gaps USING (feature)
GROUP BY feature
