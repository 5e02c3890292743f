SELECT patient_id, first_name, last_name, gender, birth_date, site
FROM registrations
QUALIFY row_number() OVER (
    PARTITION BY patient_id ORDER BY site, received_at, first_name, last_name, gender, birth_date
) = 1
