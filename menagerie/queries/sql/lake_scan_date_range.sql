-- uses: lake_rows
SELECT entity,
    try_strptime(
        regexp_extract(source_file, '^\w+/(year=\d{4}/month=\d\d/day=\d\d)/', 1),
        'year=%Y/month=%m/day=%d')::DATE AS lake_day,
    source_file, line_text, is_document
FROM lake_rows
WHERE NOT is_blank AND lake_day BETWEEN DATE '2025-04-29' AND DATE '2025-05-05'
