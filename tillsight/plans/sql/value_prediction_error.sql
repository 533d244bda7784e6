SELECT
    model_version,
    count(*) AS n_scores,
    count(total_price) AS n_matched,
    avg(abs(predicted_value - total_price)) AS mae,
    avg(predicted_value) FILTER (total_price IS NOT NULL) AS mean_predicted,
    avg(total_price) AS mean_actual
FROM (
    SELECT DISTINCT * FROM score_log WHERE customer_id IS NOT NULL AND isfinite(predicted_value)
) AS s
ASOF LEFT JOIN {purchase_events} AS p ON s.customer_id = p.customer_id AND scored_at < invoice_date
GROUP BY model_version
