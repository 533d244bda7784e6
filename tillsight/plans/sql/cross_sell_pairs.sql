WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets FROM {basket_items}
)
SELECT
    a.stock_code,
    (row_number() OVER (PARTITION BY a.stock_code ORDER BY count(*) DESC, b.stock_code))::INTEGER
        AS position,
    b.stock_code AS partner_code,
    count(*) AS together,
    together / a.baskets AS confidence,
    confidence / (b.baskets / (SELECT count(DISTINCT invoice_no) FROM items)) AS lift
FROM items AS a JOIN items AS b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
GROUP BY a.stock_code, a.baskets, b.stock_code, b.baskets
HAVING count(*) >= 3
QUALIFY position <= 5
