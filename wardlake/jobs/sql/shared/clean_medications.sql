SELECT DISTINCT record_id, filled(patient_id) AS patient_id,
       filled(medication_name) AS medication_name, filled(dose) AS dose,
       filled(start_date) AS start_date, filled(end_date) AS end_date, received_at
FROM medications_log
