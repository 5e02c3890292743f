SELECT patient_id, test_name, row_number() OVER course AS reading_no, record_id, collected_at,
       test_value, test_value - lag(test_value) OVER course AS value_change,
       CAST(CAST(collected_at AS DATE) - CAST(lag(collected_at) OVER course AS DATE) AS INTEGER)
           AS days_since_previous
FROM readings
WINDOW course AS (PARTITION BY patient_id, test_name ORDER BY collected_at, record_id, test_value)
