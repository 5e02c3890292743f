SELECT *, CASE WHEN last_value > first_value THEN 'worsening'
               WHEN last_value < first_value THEN 'improving' ELSE 'stable' END AS trend
FROM (
    SELECT patient_id, test_name,
           first(test_value ORDER BY collected_at, record_id, test_value) AS first_value,
           last(test_value ORDER BY collected_at, record_id, test_value) AS last_value
    FROM readings
    WHERE test_name IN ('hba1c', 'creatinine')
    GROUP BY patient_id, test_name
    HAVING count(*) >= 2
)
