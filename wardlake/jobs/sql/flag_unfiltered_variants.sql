SELECT record_id, patient_id, allele_frequency, read_depth,
       'genomics_inconsistency' AS anomaly_type,
       'Invalid allele frequency or read depth' AS reason
FROM clean_variants
WHERE allele_frequency < 0 OR allele_frequency > 1 OR read_depth <= 0
