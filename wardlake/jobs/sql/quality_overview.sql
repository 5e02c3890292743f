SELECT dataset, 'nulls_handled' AS issue, nulls_handled AS count, 0 AS bar_bottom
FROM cleaning_metrics
UNION ALL
SELECT dataset, 'duplicates_removed', duplicates_removed, nulls_handled FROM cleaning_metrics
