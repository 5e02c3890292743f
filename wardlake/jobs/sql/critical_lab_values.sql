SELECT record_id, patient_id, test_name, test_value, unit, collected_at, site
FROM judged_readings
WHERE is_critical
