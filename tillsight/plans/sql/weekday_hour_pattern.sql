WITH purchases AS (
    SELECT *, (isodow(invoice_date) - 1) * 24 + hour(invoice_date) AS week_hour
    FROM {purchase_events} JOIN {rfm_scores} USING (customer_id)
), grid AS (
    SELECT rfm_segment, unnest(range(168)) AS week_hour FROM {rfm_scores} GROUP BY rfm_segment
)
SELECT
    rfm_segment,
    (week_hour // 24)::INTEGER AS day_of_week,
    (week_hour % 24)::INTEGER AS hour,
    count(customer_id) AS purchases,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(total_price), 0) AS revenue,
    count(customer_id) / sum(count(customer_id)) OVER (PARTITION BY rfm_segment) * 100 AS percentage
FROM grid LEFT JOIN purchases USING (rfm_segment, week_hour)
GROUP BY rfm_segment, week_hour
