SELECT DISTINCT record_id, filled(patient_ref) AS patient_id, filled(test_name) AS test_name,
       filled(test_value) AS test_value, filled(unit) AS unit,
       filled(collection_date) AS collection_date,
       filled(reference_range_low) AS reference_range_low,
       filled(reference_range_high) AS reference_range_high,
       filled(site) AS site, filled(note) AS note, received_at
FROM site_gamma_lab_results
