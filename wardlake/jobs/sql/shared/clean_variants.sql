SELECT DISTINCT record_id, filled(patient_ref) AS patient_id, filled(gene) AS gene, locus,
       filled(ref_allele) AS ref_allele, filled(alt_allele) AS alt_allele,
       filled(consequence) AS consequence,
       CASE WHEN NOT isnan(allele_frequency) THEN allele_frequency END AS allele_frequency,
       read_depth, filled(clinical_significance) AS clinical_significance, received_at
FROM genomics_variants
