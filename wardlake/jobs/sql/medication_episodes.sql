WITH valid AS (
    SELECT * FROM prescriptions WHERE first_day <= last_day
), openings AS (
    SELECT DISTINCT patient_id, medication_name, first_day
    FROM valid AS v
    WHERE NOT EXISTS (
        SELECT 1 FROM valid AS e
        WHERE e.patient_id = v.patient_id AND e.medication_name = v.medication_name
          AND e.first_day < v.first_day AND e.last_day + 1 >= v.first_day
    )
)
SELECT v.patient_id, v.medication_name, o.first_day AS episode_start,
       nullif(max(last_day), DATE '99999-01-01') AS episode_end,
       count(DISTINCT record_id) AS prescription_count
FROM valid AS v
ASOF JOIN openings AS o
    ON v.patient_id = o.patient_id AND v.medication_name = o.medication_name
    AND v.first_day >= o.first_day
GROUP BY ALL
