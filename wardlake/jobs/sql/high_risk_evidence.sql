SELECT *, patient_id IN (SELECT patient_id FROM master) AS in_master
FROM (
    SELECT patient_id, count(*) AS raised_count, max(test_value) AS max_hba1c,
           min(collected_at) AS first_raised_at, max(collected_at) AS last_raised_at
    FROM readings WHERE test_name = 'hba1c' AND test_value > 7 GROUP BY patient_id
)
JOIN (
    SELECT patient_id, count(*) AS variant_count,
           string_agg(DISTINCT gene, ',' ORDER BY gene) AS genes
    FROM retained GROUP BY patient_id
) USING (patient_id)
