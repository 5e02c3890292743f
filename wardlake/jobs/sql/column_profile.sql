WITH profiled AS (
    SELECT table_name AS dataset, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN (SELECT dataset FROM cleaning_metrics) AND data_type NOT LIKE 'STRUCT%'
    UNION ALL
    SELECT 'site_beta_patients', unnest([
        'name_given', 'name_family', 'contact_phone', 'contact_address_city',
        'contact_address_postcode'
    ]), true
)
SELECT p.dataset, p.column_name, count(c.dataset) AS row_count,
       count(c.dataset) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (cell = 'unknown') END AS unknown_count,
       CASE WHEN is_text THEN count(*) FILTER (stripped(cell) = '') END AS blank_count,
       CASE WHEN is_text THEN CAST(max(length(cell)) AS INTEGER) END AS max_length
FROM profiled AS p
LEFT JOIN raw_cells AS c ON c.dataset = p.dataset AND c.column_name = p.column_name
GROUP BY p.dataset, p.column_name, is_text
