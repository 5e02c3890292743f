WITH people AS (
    SELECT patient_id, meaningful(first_name) AS given, meaningful(last_name) AS surname,
           as_day(birth_date) AS born_on
    FROM master
    WHERE patient_id <> 'unknown'
), pairs AS (
    SELECT a.patient_id AS patient_id_a, b.patient_id AS patient_id_b,
           string_split(if(a.given = b.given, a.surname, a.given), '') AS one,
           string_split(if(a.given = b.given, b.surname, b.given), '') AS other
    FROM people AS a JOIN people AS b ON a.born_on = b.born_on AND a.patient_id < b.patient_id
    WHERE a.given = b.given OR a.surname = b.surname
), lettered AS (
    SELECT *, list_distinct(one || other) AS letters FROM pairs
)
-- DuckDB counts edits in bytes, so each letter of a pair is first replaced by a one-byte stand-in.
SELECT patient_id_a, patient_id_b, CAST(levenshtein(
    array_to_string([chr(list_position(letters, letter)) FOR letter IN one], ''),
    array_to_string([chr(list_position(letters, letter)) FOR letter IN other], '')
) AS INTEGER) AS name_distance
FROM lettered
WHERE one IS NOT NULL AND other IS NOT NULL AND name_distance <= 2
