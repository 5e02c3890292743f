SELECT patient_id, 'invalid_age' AS anomaly_type,
       'Age is missing, negative, or greater than 120' AS reason
FROM aged_master WHERE age IS NULL OR age < 0 OR age > 120
UNION ALL
SELECT patient_id, 'critical_lab_value',
       test_name || ' value ' || test_value || ' outside critical limits'
FROM judged_readings WHERE is_critical
UNION ALL
SELECT patient_id, 'invalid_medication_dates', 'Medication end_date is before start_date'
FROM clean_medications WHERE as_time(end_date) < as_time(start_date)
UNION ALL
SELECT patient_id, 'genomics_inconsistency', 'Invalid allele frequency or read depth'
FROM retained WHERE allele_frequency > 1
