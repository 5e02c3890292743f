SELECT r.*, l.unit AS listed_unit, normal_low, normal_high, critical_low, critical_high,
       coalesce(test_value < normal_low OR test_value > normal_high, false) AS is_abnormal,
       coalesce(test_value < critical_low OR test_value > critical_high, false) AS is_critical
FROM readings AS r
LEFT JOIN lab_test_ranges AS l ON r.test_name = l.test_name
