SELECT chapter, count(DISTINCT patient_id) AS patient_count FROM chaptered GROUP BY chapter
