SELECT record_id, patient_id, test_name, test_value, normal_low, normal_high,
       is_abnormal AS outside_reference_range, is_critical
FROM judged_readings
