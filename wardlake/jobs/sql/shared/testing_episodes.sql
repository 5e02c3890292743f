WITH marked AS (
    SELECT patient_id, record_id, collected_at,
           collected_at >= lag(collected_at) OVER (PARTITION BY patient_id ORDER BY collected_at)
               + INTERVAL 72 HOUR AS after_gap
    FROM readings
    WHERE collected_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY patient_id ORDER BY collected_at)
               AS episode
    FROM marked
)
SELECT patient_id, min(collected_at) AS episode_start, max(collected_at) AS episode_end,
       count(DISTINCT record_id) AS reading_count
FROM numbered
GROUP BY patient_id, episode
