SELECT site, gender, age_band, count(*) AS patient_count,
       count(*) FILTER (high_risk) AS high_risk_count,
       count(*) FILTER (high_risk) / count(*) AS high_risk_rate
FROM (
    SELECT site, gender, patient_id IN (SELECT patient_id FROM cohort) AS high_risk,
           CASE WHEN age BETWEEN 0 AND 120 THEN concat(age // 10 * 10, '-', age // 10 * 10 + 9)
                ELSE 'unknown' END AS age_band
    FROM aged_master
)
GROUP BY CUBE (site, gender, age_band)
HAVING count(*) > 0
