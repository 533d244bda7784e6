WITH last_sales AS (
    SELECT customer_id, max(invoice_date) AS last_sale_at FROM {clean_sales} GROUP BY ALL
), lapsed AS (
    SELECT customer_id, cluster_id, monetary, last_sale_at
    FROM (SELECT customer_id, cluster_id FROM {assign_clusters})
    JOIN {build_customer_features} USING (customer_id)
    JOIN {cluster_strategies} USING (cluster_id)
    JOIN last_sales USING (customer_id)
    WHERE strategy = 'Lapsed Customers'
), tried AS (
    SELECT
        lapsed.*,
        count(DISTINCT campaign_id) FILTER (
            sent_at <= (SELECT max(last_sale_at) FROM last_sales) - INTERVAL 31 DAY
        ) AS unanswered,
        count(DISTINCT campaign_id) AS campaigns
    FROM lapsed
    LEFT JOIN campaign_contacts AS sent
        ON sent.customer_id = lapsed.customer_id AND sent_at > last_sale_at
    GROUP BY ALL
)
SELECT
    * EXCLUDE (campaigns),
    campaigns - unanswered AS pending,
    CASE
        WHEN unanswered >= 3 THEN 'suppress'
        WHEN pending > 0 THEN 'wait'
        WHEN unanswered = 2 THEN 'final_offer'
        ELSE 'reactivate'
    END AS action
FROM tried
