SELECT p.*,
       l.* EXCLUDE (patient_id) RENAME (site AS site_lab),
       v.* EXCLUDE (patient_id)
           RENAME (record_id AS record_id_geno, received_at AS received_at_geno),
       d.* EXCLUDE (patient_id)
           RENAME (record_id AS record_id_diag, note AS note_diag, received_at AS received_at_diag),
       m.* EXCLUDE (patient_id)
           RENAME (record_id AS record_id_med, received_at AS received_at_med)
FROM master AS p
LEFT JOIN clean_labs AS l ON l.patient_id = p.patient_id
LEFT JOIN clean_variants AS v ON v.patient_id = p.patient_id
LEFT JOIN clean_diagnoses AS d ON d.patient_id = p.patient_id
LEFT JOIN clean_medications AS m ON m.patient_id = p.patient_id
