WITH total AS (
    SELECT count(DISTINCT invoice_no) AS n, greatest(5, n / 1000) AS needed FROM {basket_items}
), items AS (
    SELECT *
    FROM {basket_items}
    QUALIFY count(*) OVER (PARTITION BY stock_code) >= (SELECT needed FROM total)
), twos AS (
    SELECT invoice_no, [a.stock_code, b.stock_code] AS codes
    FROM items AS a JOIN items AS b USING (invoice_no)
    WHERE a.stock_code < b.stock_code
    QUALIFY count(*) OVER (PARTITION BY a.stock_code, b.stock_code) >= (SELECT needed FROM total)
), threes AS (
    SELECT invoice_no, list_append(twos.codes, stock_code) AS codes
    FROM twos JOIN items USING (invoice_no)
    WHERE twos.codes[2] < stock_code
    QUALIFY count(*) OVER (PARTITION BY twos.codes, stock_code) >= (SELECT needed FROM total)
), fours AS (
    SELECT invoice_no, list_append(threes.codes, stock_code) AS codes
    FROM threes JOIN items USING (invoice_no)
    WHERE threes.codes[3] < stock_code
    QUALIFY count(*) OVER (PARTITION BY threes.codes, stock_code) >= (SELECT needed FROM total)
)
SELECT
    codes[1] AS product_1,
    codes[2] AS product_2,
    coalesce(codes[3], '') AS product_3,
    coalesce(codes[4], '') AS product_4,
    len(codes)::INTEGER AS size,
    count(*) AS baskets,
    count(*) / (SELECT n FROM total) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY codes
