WITH changes AS (
    SELECT customer_id, cutoff AS valid_from, rfm_segment
    FROM {monthly_segments}
    WHERE cutoff = date_trunc('quarter', cutoff)
    QUALIFY rfm_segment IS DISTINCT FROM
        lag(rfm_segment) OVER (PARTITION BY customer_id ORDER BY cutoff)
)
SELECT
    customer_id,
    valid_from,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    rfm_segment,
    valid_to IS NULL AS is_current
FROM changes
