SELECT stock_code, description
FROM {clean_sales}
GROUP BY stock_code, description
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1
