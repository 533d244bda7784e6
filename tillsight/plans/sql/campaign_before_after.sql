WITH first_messages AS (
    SELECT campaign_id, customer_id, min(sent_at) AS sent_at FROM {sent_contacts} GROUP BY ALL
), recipients AS (
    SELECT
        campaign_id,
        coalesce(sum(total_price) FILTER (invoice_date <= sent_at), 0) AS earlier,
        coalesce(sum(total_price) FILTER (invoice_date > sent_at), 0) AS later
    FROM first_messages AS m
    LEFT JOIN {clean_sales} AS s
        ON s.customer_id = m.customer_id
        AND invoice_date > sent_at - INTERVAL 30 DAY AND invoice_date <= sent_at + INTERVAL 30 DAY
    WHERE sent_at >= (SELECT min(invoice_date) + INTERVAL 30 DAY FROM {clean_sales})
        AND sent_at <= (SELECT max(invoice_date) - INTERVAL 30 DAY FROM {clean_sales})
    GROUP BY campaign_id, m.customer_id
)
SELECT
    campaign_id,
    count(*) AS recipients,
    count(*) FILTER (earlier > 0) AS buyers_before,
    count(*) FILTER (later > 0) AS buyers_after,
    sum(earlier) AS spend_before,
    sum(later) AS spend_after,
    (spend_after - spend_before) / nullif(spend_before, 0) * 100 AS change_pct
FROM recipients
GROUP BY campaign_id
