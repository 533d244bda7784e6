SELECT
    invoice_no,
    customer_id,
    invoice_date,
    stock_code,
    quantity,
    unit_price,
    count(*) OVER product AS product_lines,
    median(quantity::DOUBLE) OVER product AS usual_quantity,
    median(unit_price::DOUBLE) OVER product AS usual_price,
    CASE
        WHEN quantity > usual_quantity * 100 THEN 'quantity'
        WHEN unit_price::DOUBLE > usual_price * 10 THEN 'high_price'
        WHEN unit_price::DOUBLE * 10 < usual_price THEN 'low_price'
    END AS fault,
    CASE
        WHEN fault = 'quantity' THEN (quantity - usual_quantity) * unit_price
        ELSE quantity * (unit_price - usual_price)
    END AS excess_value
FROM {clean_sales}
WINDOW product AS (PARTITION BY stock_code)
QUALIFY fault IS NOT NULL
