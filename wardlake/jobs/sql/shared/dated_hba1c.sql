SELECT patient_id, record_id, test_value, collected_at, CAST(collected_at AS DATE) AS collected_on
FROM readings
WHERE test_name = 'hba1c' AND test_value IS NOT NULL AND collected_at IS NOT NULL
