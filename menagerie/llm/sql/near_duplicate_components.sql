-- Documents link if they share 85% of their 4-word shingles; links are followed to the least id.
WITH RECURSIVE
worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
    WHERE doc_id IS NOT NULL),
placed AS (
    SELECT DISTINCT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward,
                     lead(word, 3) OVER onward) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 3, 1)),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS src, b.doc_id AS dst
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT src, dst FROM links
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON other = src)
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(least_id, doc_id) AS component_id
FROM worded
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, min(other) AS least_id FROM reached GROUP BY doc_id) USING (doc_id)
