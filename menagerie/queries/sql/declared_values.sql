-- uses: declared_fields
-- Each declared place of each fetched JSON object, as far as its nesting follows the shape.
WITH RECURSIVE places(response_id, entity, path, field_path, kind, is_optional, content) AS (
    SELECT response_id, entity, '$', '$', 'object', false, TRY_CAST(body AS JSON)
    FROM api_responses
    WHERE http_status = 200
    UNION ALL (
        SELECT p.response_id, p.entity, f.path, p.field_path || f.path[len(p.path) + 1:], f.kind,
            f.is_optional, p.content -> ('$' || f.path[len(p.path) + 1:])
        FROM places AS p
        JOIN declared_fields AS f
            ON f.entity = p.entity AND regexp_extract(f.path, '^(.*)\.\w+$', 1) = p.path
        WHERE json_type(p.content) = 'OBJECT'
        UNION ALL
        SELECT p.response_id, p.entity, f.path,
            p.field_path
                || '[' || generate_subscripts(json_extract(p.content, '$[*]'), 1) - 1 || ']',
            f.kind, f.is_optional, unnest(json_extract(p.content, '$[*]'))
        FROM places AS p
        JOIN declared_fields AS f ON f.entity = p.entity AND f.path = p.path || '[]'))
SELECT *, coalesce(json_type(content), 'NULL') AS json_kind, content ->> '$' AS text
FROM places
WHERE path <> '$'
