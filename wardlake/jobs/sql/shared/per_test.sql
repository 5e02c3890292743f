SELECT test_name, avg(test_value) AS mean, quantile_cont(test_value, 0.5) AS median,
       stddev_samp(test_value) AS std, count(*) FILTER (is_abnormal) AS abnormal_count
FROM judged_readings
GROUP BY test_name
