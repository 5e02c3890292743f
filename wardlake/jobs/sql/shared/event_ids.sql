SELECT 'site_gamma_lab_results' AS dataset, patient_id FROM clean_labs
UNION ALL SELECT 'genomics_variants', patient_id FROM clean_variants
UNION ALL SELECT 'diagnoses_icd10', patient_id FROM clean_diagnoses
UNION ALL SELECT 'medications_log', patient_id FROM clean_medications
