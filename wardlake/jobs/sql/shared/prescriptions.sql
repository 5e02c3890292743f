SELECT record_id, patient_id, folded(medication_name) AS medication_name,
       as_day(start_date) AS first_day,
       coalesce(as_day(end_date), DATE '99999-01-01') AS last_day
FROM clean_medications
WHERE as_day(start_date) IS NOT NULL
