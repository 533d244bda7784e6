SELECT
    ['month_country', 'month', 'country', 'total'][grouping(s.sale_month, s.country) + 1] AS grain,
    coalesce(s.sale_month, 'ALL') AS sale_month,
    coalesce(s.country, 'ALL') AS country,
    sum(total_price) AS revenue,
    sum(quantity)::BIGINT AS quantity,
    count(DISTINCT invoice_no) AS invoices,
    count(DISTINCT customer_id) AS customers,
    revenue / invoices AS avg_invoice_value
FROM (SELECT *, strftime(invoice_date, '%Y-%m') AS sale_month FROM {clean_sales}) AS s
GROUP BY CUBE (s.sale_month, s.country)
HAVING count(*) > 0
