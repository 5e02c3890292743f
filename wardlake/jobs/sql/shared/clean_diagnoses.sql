SELECT DISTINCT record_id, filled(patient_id) AS patient_id, filled(icd10_code) AS icd10_code,
       filled(diagnosis_date) AS diagnosis_date, filled(note) AS note, received_at
FROM diagnoses_icd10
