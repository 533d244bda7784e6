SELECT
    model_version,
    probability,
    EXISTS (
        FROM {purchase_events} AS p
        WHERE p.customer_id = s.customer_id
            AND invoice_date > scored_at AND invoice_date < scored_at + INTERVAL 31 DAY
    )::INTEGER AS label
FROM (SELECT DISTINCT * FROM score_log) AS s
WHERE customer_id IS NOT NULL
    AND probability BETWEEN 0 AND 1
    AND scored_at <= (SELECT max(invoice_date) - INTERVAL 31 DAY FROM {purchase_events})
