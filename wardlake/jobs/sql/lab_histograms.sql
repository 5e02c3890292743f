WITH axes AS (
    SELECT test_name, if(min(test_value) = max(test_value), 0.5, 0) AS margin,
           min(test_value) - margin AS low, max(test_value) + margin AS high
    FROM readings
    WHERE test_name IN ('hba1c', 'creatinine') AND test_value IS NOT NULL
    GROUP BY test_name
), binned AS (
    SELECT test_name, test_value, least(floor((test_value - low) * 20 / (high - low)), 19) AS bin
    FROM readings JOIN axes USING (test_name)
)
SELECT test_name, CAST(bin AS INTEGER) AS bin, low + bin * (high - low) / 20 AS bin_low,
       low + (bin + 1) * (high - low) / 20 AS bin_high, count(test_value) AS count,
       if(test_name = 'hba1c', 4.0, 0.6)::DOUBLE AS normal_low,
       if(test_name = 'hba1c', 5.6, 1.2)::DOUBLE AS normal_high
FROM (SELECT *, unnest(range(20)) AS bin FROM axes)
LEFT JOIN binned USING (test_name, bin)
GROUP BY ALL
