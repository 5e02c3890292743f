WITH has AS (
    SELECT *, count(*) OVER (PARTITION BY chapter) AS patients
    FROM (SELECT DISTINCT patient_id, chapter FROM chaptered WHERE chapter <> 'unknown')
)
SELECT a.chapter AS chapter_a, b.chapter AS chapter_b, a.patients AS patients_a,
       b.patients AS patients_b, count(*) AS patients_both,
       count(*) * (SELECT count(DISTINCT patient_id) FROM has) / (a.patients * b.patients) AS lift
FROM has AS a JOIN has AS b ON a.patient_id = b.patient_id AND a.chapter < b.chapter
GROUP BY a.chapter, b.chapter, a.patients, b.patients
