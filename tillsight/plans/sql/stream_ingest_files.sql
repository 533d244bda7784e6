WITH fates AS (
    SELECT
        *,
        CASE
            WHEN is_skipped THEN 'skipped'
            WHEN reason IS NOT NULL THEN 'rejected'
            WHEN quantity > 0 AND unit_price > 0
                AND (invoice_no || stock_code || description || country) IS NOT NULL
                AND invoice_date IS NOT NULL AND customer_id IS NOT NULL
                THEN if(starts_with(invoice_no, 'C'), 'return', 'sale')
            ELSE 'dropped'
        END AS fate
    FROM {parsed_lines}
)
SELECT
    file_name,
    count(*) FILTER (fate = 'skipped') AS n_skipped,
    count(*) FILTER (fate = 'rejected') AS n_rejected,
    count(*) FILTER (fate = 'dropped') AS n_dropped,
    count(*) FILTER (fate = 'return') AS n_returns,
    count(*) FILTER (fate = 'sale') AS n_sales,
    coalesce(sum(quantity::DECIMAL(19, 0) * unit_price) FILTER (fate = 'sale'), 0) AS revenue
FROM fates
GROUP BY file_name
