SELECT record_id, patient_id, icd10_code, chapter FROM chaptered
