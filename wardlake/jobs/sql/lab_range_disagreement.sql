SELECT site, test_name, count(*) AS reading_count,
       count(*) FILTER (folded(unit) NOT IN ('unknown', folded(listed_unit))) AS unit_mismatches,
       count(by_site) AS comparable_count,
       count(*) FILTER (by_site AND NOT is_abnormal) AS abnormal_by_site_only,
       count(*) FILTER (is_abnormal AND NOT by_site) AS abnormal_by_lookup_only
FROM (
    SELECT *, CASE WHEN reference_range_low IS NOT NULL AND reference_range_high IS NOT NULL
                   THEN test_value < reference_range_low OR test_value > reference_range_high
              END AS by_site
    FROM judged_readings
    WHERE listed_unit IS NOT NULL
)
GROUP BY site, test_name
