WITH cut AS (
    SELECT
        *,
        line_text = '' OR starts_with(line_text, 'InvoiceNo,') AS is_skipped,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){8}') AS is_record,
        [
            CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
        ] AS texts
    FROM (SELECT DISTINCT * FROM export_lines)
), fields AS (
    SELECT *, [CASE WHEN t NOT IN ('', 'NA', 'N/A', 'null', 'NaN') THEN t END FOR t IN texts] AS f
    FROM cut
), typed AS (
    SELECT
        *,
        f[1] AS invoice_no,
        f[2] AS stock_code,
        f[3] AS description,
        try_cast(regexp_extract(f[4], '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS quantity,
        try_cast(
            regexp_extract(f[5], '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$') AS TIMESTAMP
        ) AS invoice_date,
        try_cast(regexp_extract(f[6], '^-?[0-9]+(\.[0-9]{1,3})?$') AS DECIMAL(18, 3)) AS unit_price,
        try_cast(regexp_extract(f[7], '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS customer_id,
        f[8] AS country
    FROM fields
)
SELECT
    * EXCLUDE (is_record, texts, f),
    CASE
        WHEN is_skipped THEN NULL
        WHEN NOT is_record THEN 'structure'
        WHEN f[4] IS NOT NULL AND quantity IS NULL THEN 'quantity'
        WHEN f[5] IS NOT NULL AND invoice_date IS NULL THEN 'invoice_date'
        WHEN f[6] IS NOT NULL AND unit_price IS NULL THEN 'unit_price'
        WHEN f[7] IS NOT NULL AND customer_id IS NULL THEN 'customer_id'
    END AS reason
FROM typed
