WITH RECURSIVE has AS (
    SELECT DISTINCT patient_id, category FROM chaptered WHERE category IS NOT NULL
), population AS (
    SELECT count(DISTINCT patient_id) AS patients FROM has
), owned AS (
    SELECT DISTINCT patient_id, CAST([] AS VARCHAR[]) AS members FROM has
    UNION ALL
    SELECT patient_id, members || [category]
    FROM owned JOIN has USING (patient_id)
    WHERE category > coalesce(members[-1], '')
    QUALIFY count(*) OVER (PARTITION BY members, category)
        >= (SELECT greatest(3, patients / 1000) FROM population)
)
SELECT array_to_string(members, ',') AS categories, CAST(len(members) AS INTEGER) AS set_size,
       count(*) AS patient_count, count(*) / (SELECT patients FROM population) AS support
FROM owned
WHERE len(members) > 0
GROUP BY members
