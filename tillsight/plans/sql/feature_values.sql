SELECT *
FROM (SELECT customer_id, COLUMNS(* EXCLUDE (customer_id))::DOUBLE FROM {build_customer_features})
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (customer_id))))
