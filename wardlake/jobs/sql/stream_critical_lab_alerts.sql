SELECT DISTINCT record_id, patient_id, test_name, test_value,
       if(test_value < critical_low, 'low', 'high') AS direction,
       if(test_value < critical_low, critical_low, critical_high) AS critical_limit
FROM judged_readings
WHERE is_critical
