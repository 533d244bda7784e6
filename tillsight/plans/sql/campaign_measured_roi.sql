WITH credits AS (
    SELECT campaign_id, customer_id, total_price
    FROM {purchase_events} JOIN {sent_contacts} USING (customer_id)
    WHERE sent_at < invoice_date AND invoice_date < sent_at + INTERVAL 31 DAY
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, invoice_date ORDER BY sent_at DESC, contact_id DESC
    ) = 1
), earned AS (
    SELECT campaign_id, count(DISTINCT customer_id) AS buyers, sum(total_price) AS takings
    FROM credits
    GROUP BY campaign_id
), reach AS (
    SELECT campaign_id, count(DISTINCT customer_id) AS contacted
    FROM {sent_contacts}
    GROUP BY campaign_id
)
SELECT
    campaign_id,
    coalesce(contacted, 0) AS reached,
    coalesce(buyers, 0) AS converted,
    coalesce(takings, 0) AS revenue,
    converted / contacted * 100 AS measured_conversion_pct,
    if(cost > 0, (revenue - cost) / cost * 100, 0) AS roi_pct
FROM (SELECT campaign_id, if(isfinite(cost), cost, 5000) AS cost FROM campaigns)
LEFT JOIN reach USING (campaign_id)
LEFT JOIN earned USING (campaign_id)
