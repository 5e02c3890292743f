SELECT * REPLACE (folded(test_name) AS test_name), as_time(collection_date) AS collected_at
FROM refined_labs
