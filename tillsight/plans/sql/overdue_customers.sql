WITH rhythm AS (
    SELECT
        customer_id,
        count(*) + 1 AS purchases,
        median(days_since_prev_purchase::DOUBLE) AS median_gap
    FROM {repurchase_training_set}
    GROUP BY customer_id
)
SELECT rhythm.*, recency, monetary, rfm_segment
FROM rhythm JOIN {rfm_scores} USING (customer_id)
WHERE purchases >= 3 AND recency > 30 AND recency > 2 * median_gap
