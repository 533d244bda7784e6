SELECT
    date_trunc('month', received_at)::DATE AS received_month,
    CASE
        WHEN customer_id IS NULL THEN 'no_customer'
        WHEN invoice_no IS NULL OR stock_code IS NULL OR description IS NULL OR quantity IS NULL
            OR invoice_date IS NULL OR unit_price IS NULL OR country IS NULL THEN 'incomplete'
        WHEN quantity <= 0 THEN 'bad_quantity'
        WHEN unit_price <= 0 THEN 'bad_price'
        WHEN starts_with(invoice_no, 'C') THEN 'return'
        ELSE 'sale'
    END AS outcome,
    count(*) AS n_lines,
    count(*) / sum(count(*)) OVER (PARTITION BY received_month) * 100 AS percentage,
    coalesce(sum(quantity::DECIMAL(19, 0) * unit_price), 0) AS amount
FROM invoice_lines
GROUP BY received_month, outcome
