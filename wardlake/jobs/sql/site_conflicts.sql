WITH winners AS (
    SELECT * FROM registrations
    WHERE patient_id <> 'unknown'
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, site
        ORDER BY received_at, first_name, last_name, gender, birth_date
    ) = 1
), fields AS (
    SELECT patient_id, site, 'first_name' AS field_name, first_name AS written,
           meaningful(first_name) AS meant
    FROM winners
    UNION ALL
    SELECT patient_id, site, 'last_name', last_name, meaningful(last_name) FROM winners
    UNION ALL
    SELECT patient_id, site, 'gender', gender,
           CASE folded(gender) WHEN 'f' THEN 'female' WHEN 'm' THEN 'male'
                ELSE meaningful(gender) END
    FROM winners
    UNION ALL
    SELECT patient_id, site, 'birth_date', birth_date, CAST(as_day(birth_date) AS VARCHAR)
    FROM winners
)
SELECT patient_id, field_name, a.written AS alpha_value, b.written AS beta_value
FROM fields AS a JOIN fields AS b USING (patient_id, field_name)
WHERE a.site = 'alpha' AND b.site = 'beta' AND a.meant <> b.meant
