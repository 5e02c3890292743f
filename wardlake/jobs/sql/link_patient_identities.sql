WITH RECURSIVE details AS (
    SELECT patient_id, meaningful(first_name) AS given, meaningful(last_name) AS surname,
           as_day(birth_date) AS born_on, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM registrations
    WHERE patient_id <> 'unknown'
), links AS (
    SELECT a.patient_id AS one, b.patient_id AS other
    FROM details AS a JOIN details AS b USING (given, surname, born_on)
    UNION
    SELECT a.patient_id, b.patient_id
    FROM details AS a JOIN details AS b USING (digits)
    WHERE trim(digits, '0') <> ''
), reached AS (
    SELECT patient_id, patient_id AS one FROM details
    UNION
    SELECT patient_id, other FROM reached JOIN links USING (one)
)
SELECT patient_id, min(one) AS person_id, count(DISTINCT one) AS id_count
FROM reached
GROUP BY patient_id
