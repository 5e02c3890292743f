SELECT p.*, l.* EXCLUDE (patient_id) RENAME (site AS site_lab)
FROM master AS p LEFT JOIN clean_labs AS l ON l.patient_id = p.patient_id
