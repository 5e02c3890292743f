SELECT 'site_alpha_patients' AS dataset, *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM site_alpha_patients)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'site_beta_patients', *
FROM (
    SELECT patientid, gender, birthdate, CAST(received_at AS VARCHAR) AS received_at,
           name.given AS name_given, name.family AS name_family, contact.phone AS contact_phone,
           contact.address.city AS contact_address_city,
           contact.address.postcode AS contact_address_postcode
    FROM site_beta_patients
)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'site_gamma_lab_results', *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM site_gamma_lab_results)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'genomics_variants', *
FROM (
    SELECT CAST(COLUMNS(*) AS VARCHAR)
    FROM (SELECT * REPLACE (if(isnan(allele_frequency), NULL, allele_frequency) AS allele_frequency)
          FROM genomics_variants)
)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'diagnoses_icd10', *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM diagnoses_icd10)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'medications_log', *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM medications_log)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
