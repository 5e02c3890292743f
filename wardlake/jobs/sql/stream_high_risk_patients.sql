SELECT *, greatest(lab_received_at, variant_received_at) AS qualified_at
FROM (
    SELECT patient_id, min(received_at) AS lab_received_at
    FROM readings WHERE test_name = 'hba1c' AND test_value > 7 GROUP BY patient_id
)
JOIN (
    SELECT patient_id, min(received_at) AS variant_received_at FROM retained GROUP BY patient_id
) USING (patient_id)
