WITH moves AS (
    SELECT
        cutoff,
        lag(rfm_segment, 1, 'New') OVER (PARTITION BY customer_id ORDER BY cutoff) AS from_segment,
        rfm_segment AS to_segment
    FROM {monthly_segments}
)
SELECT
    *,
    count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY cutoff, from_segment) * 100 AS percentage
FROM moves
GROUP BY cutoff, from_segment, to_segment
