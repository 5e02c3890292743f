SELECT *, coalesce((
    SELECT arg_min(chapter_name, code_range)
    FROM icd10_chapters
    WHERE category BETWEEN left(code_range, 3) AND right(code_range, 3)
), 'unknown') AS chapter
FROM (SELECT *, category_of(icd10_code) AS category FROM clean_diagnoses)
