SELECT CAST(row_number() OVER (ORDER BY patient_count DESC, chapter) AS INTEGER) AS bar_order, *
FROM top_chapters
