SELECT CAST(received_at AS DATE) AS received_day, filled(site) AS site, count(*) AS rows_in,
       count(*) FILTER (filled(patient_ref) = 'unknown' OR stripped(patient_ref) = '')
           AS missing_ids,
       count(*) FILTER (as_number(test_value) IS NULL) AS unusable_values,
       count(*) FILTER (as_day(collection_date) IS NULL) AS undated,
       count(*) FILTER (CAST(received_at AS DATE) - as_day(collection_date) > 3) AS late_rows
FROM site_gamma_lab_results
GROUP BY ALL
