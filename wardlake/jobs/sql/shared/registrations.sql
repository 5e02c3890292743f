SELECT filled(patient_id) AS patient_id, filled(first_name) AS first_name,
       filled(last_name) AS last_name, filled(sex) AS gender,
       filled(date_of_birth) AS birth_date, 'alpha' AS site, phone, received_at
FROM site_alpha_patients
UNION ALL
SELECT filled(patientid), filled(name.given), filled(name.family), filled(gender),
       filled(birthdate), 'beta', contact.phone, received_at
FROM site_beta_patients
