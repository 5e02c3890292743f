SELECT * FROM master LEFT JOIN clean_diagnoses USING (patient_id)
