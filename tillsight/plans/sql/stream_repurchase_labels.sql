SELECT customer_id, invoice_date, total_price, days_since_prev_purchase, will_purchase_next_month
FROM {repurchase_training_set}
WHERE next_purchase_date IS NOT NULL
    OR invoice_date <= (SELECT max(invoice_date) - INTERVAL 31 DAY FROM {purchase_events})
