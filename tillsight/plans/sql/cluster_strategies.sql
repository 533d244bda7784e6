WITH chosen AS (
    SELECT
        cluster_id,
        size,
        description,
        CASE
            WHEN description LIKE 'Recent%High%' THEN 'High-Value Active Customers'
            WHEN description LIKE 'Recent%Low%' THEN 'New or Low-Spend Customers'
            WHEN description LIKE 'Inactive%High%' THEN 'Churning High-Value Customers'
            WHEN description LIKE 'Inactive%' THEN 'Lapsed Customers'
            ELSE 'Moderate Value/Engagement Customers'
        END AS strategy
    FROM {cluster_profiles}
)
SELECT * FROM chosen LEFT JOIN {strategy_actions} USING (strategy)
