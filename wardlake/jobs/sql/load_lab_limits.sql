SELECT file_path, entry.key AS test_name, entry.value ->> 'unit' AS unit,
       CAST(entry.value ->> 'normal_low' AS DOUBLE) AS normal_low,
       CAST(entry.value ->> 'normal_high' AS DOUBLE) AS normal_high,
       CAST(entry.value ->> 'critical_low' AS DOUBLE) AS critical_low,
       CAST(entry.value ->> 'critical_high' AS DOUBLE) AS critical_high
FROM delivered_json, json_each(document) AS entry
WHERE ends_with(file_path, '/reference/lab_test_ranges.json') AND json_type(document) = 'OBJECT'
