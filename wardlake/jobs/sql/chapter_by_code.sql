SELECT record_id, patient_id, icd10_code, chapter
FROM clean_diagnoses LEFT JOIN icd10_code_chapters USING (icd10_code)
