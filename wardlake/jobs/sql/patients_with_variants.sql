SELECT * FROM master LEFT JOIN clean_variants USING (patient_id)
