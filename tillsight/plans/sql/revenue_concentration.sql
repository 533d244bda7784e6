SELECT
    customer_id,
    monetary,
    row_number() OVER ranking AS position,
    row_number() OVER ranking / count(*) OVER () * 100 AS customer_pct,
    sum(monetary) OVER ranking / sum(monetary) OVER () * 100 AS cumulative_revenue_pct
FROM {build_customer_features}
WINDOW ranking AS (ORDER BY monetary DESC, customer_id)
