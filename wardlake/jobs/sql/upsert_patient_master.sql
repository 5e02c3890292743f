WITH starting AS (
    SELECT patient_id, first_name, last_name, gender, birth_date, site
    FROM registrations
    WHERE received_at < TIMESTAMP '2025-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY patient_id
        ORDER BY site, received_at, first_name, last_name, gender, birth_date
    ) = 1
)
SELECT m.*, CASE WHEN s.patient_id IS NULL THEN 'inserted'
                 WHEN m = s THEN 'unchanged' ELSE 'updated' END AS action
FROM master AS m LEFT JOIN starting AS s ON m.patient_id = s.patient_id
