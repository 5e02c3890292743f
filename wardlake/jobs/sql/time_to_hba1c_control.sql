WITH entries AS (
    SELECT patient_id, min(collected_on) AS entered
    FROM dated_hba1c WHERE test_value > 7 GROUP BY patient_id
), courses AS (
    SELECT patient_id IN (SELECT patient_id FROM retained) AS carrier, entered,
           min(collected_on) FILTER (collected_on > entered AND test_value <= 7) AS controlled_on,
           max(collected_on) AS last_seen
    FROM entries JOIN dated_hba1c USING (patient_id)
    GROUP BY patient_id, entered
), exits AS (
    SELECT carrier, CAST(coalesce(controlled_on, last_seen) - entered AS INTEGER) AS days,
           count(controlled_on) AS controlled, count(*) - count(controlled_on) AS censored
    FROM courses GROUP BY ALL
), risks AS (
    SELECT carrier, days,
           CAST(sum(controlled + censored) OVER (PARTITION BY carrier ORDER BY days DESC) AS BIGINT)
               AS at_risk,
           controlled, censored
    FROM exits
)
SELECT *, product(1 - controlled / at_risk) OVER (PARTITION BY carrier ORDER BY days)
           AS still_raised
FROM risks
