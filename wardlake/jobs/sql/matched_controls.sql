WITH eligible AS (
    SELECT patient_id, site, gender, 2026 - age AS birth_year,
           patient_id IN (SELECT patient_id FROM cohort) AS is_case
    FROM aged_master
    WHERE patient_id <> 'unknown' AND age IS NOT NULL
), queued AS (
    SELECT *, row_number() OVER (
        PARTITION BY site, gender, birth_year, is_case ORDER BY sha256(patient_id)
    ) AS place
    FROM eligible
)
SELECT cases.patient_id AS case_id, controls.patient_id AS control_id, site, gender, birth_year
FROM (SELECT * FROM queued WHERE is_case) AS cases
LEFT JOIN (SELECT * FROM queued WHERE NOT is_case) AS controls
    USING (site, gender, birth_year, place)
