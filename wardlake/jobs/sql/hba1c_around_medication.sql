WITH starts AS (
    SELECT patient_id, medication_name, min(first_day) AS started_on
    FROM prescriptions GROUP BY ALL
), paired AS (
    SELECT patient_id, medication_name, started_on,
           last(test_value ORDER BY collected_at, record_id, test_value)
               FILTER (collected_on <= started_on) AS value_before,
           first(test_value ORDER BY collected_at, record_id, test_value)
               FILTER (collected_on > started_on) AS value_after
    FROM starts LEFT JOIN dated_hba1c USING (patient_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN value_after > value_before THEN 'worsening'
               WHEN value_after < value_before THEN 'improving'
               WHEN value_after = value_before THEN 'stable' END AS trend
FROM paired
