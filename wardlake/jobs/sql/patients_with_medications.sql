SELECT * FROM master LEFT JOIN clean_medications USING (patient_id)
