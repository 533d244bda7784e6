WITH changes AS (
    SELECT
        customer_id,
        CASE
            WHEN min(received_at) > any_value(cut) THEN 'inserted'
            WHEN max(received_at) > any_value(cut) THEN 'updated'
            ELSE 'carried'
        END AS change
    FROM (
        SELECT *, (SELECT max(received_at) - INTERVAL 30 DAY FROM invoice_lines) AS cut
        FROM {uploaded_sales}
    )
    GROUP BY customer_id
)
SELECT * FROM {build_customer_features} JOIN changes USING (customer_id)
