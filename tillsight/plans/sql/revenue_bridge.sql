WITH spending AS (
    SELECT
        customer_id,
        date_trunc('month', invoice_date)::DATE AS sale_month,
        sum(total_price) AS spent
    FROM {clean_sales}
    GROUP BY ALL
), grid AS (
    SELECT
        customer_id,
        unnest(
            generate_series(
                min(sale_month), (SELECT max(sale_month) FROM spending), INTERVAL 1 MONTH
            )
        )::DATE AS sale_month
    FROM spending
    GROUP BY customer_id
), steps AS (
    SELECT
        sale_month,
        coalesce(spent, 0) AS later,
        lag(coalesce(spent, 0)) OVER (PARTITION BY customer_id ORDER BY sale_month) AS earlier
    FROM grid LEFT JOIN spending USING (customer_id, sale_month)
)
SELECT
    sale_month,
    coalesce(sum(earlier), 0) AS previous,
    coalesce(sum(later) FILTER (earlier IS NULL), 0) AS new,
    coalesce(sum(later) FILTER (earlier = 0), 0) AS won_back,
    coalesce(sum(later - earlier) FILTER (earlier > 0 AND later > earlier), 0) AS expansion,
    coalesce(sum(earlier - later) FILTER (later > 0 AND earlier > later), 0) AS contraction,
    coalesce(sum(earlier) FILTER (later = 0), 0) AS lost,
    sum(later) AS revenue
FROM steps
GROUP BY sale_month
