-- uses: current_links
WITH RECURSIVE nodes AS (
    SELECT *, count(*) OVER () AS node_count,
        (SELECT count(*) FROM current_links WHERE source_entity = n.entity AND source_id = n.id)
            AS degree
    FROM (SELECT entity, id FROM documents UNION SELECT entity, id FROM current_links) AS n),
scores(step, entity, id, degree, score) AS (
    SELECT 0, entity, id, degree, 1 / node_count FROM nodes
    UNION ALL
    SELECT step + 1, entity, id, s.degree, 0.15 / node_count + 0.85 * (
        coalesce(received, 0) + sum(if(s.degree = 0, score, 0)) OVER () / node_count)
    FROM scores AS s
    JOIN nodes USING (entity, id)
    LEFT JOIN (
        SELECT l.entity, l.id, sum(score / degree) AS received
        FROM scores AS sender
        JOIN current_links AS l ON source_entity = sender.entity AND source_id = sender.id
        GROUP BY l.entity, l.id) USING (entity, id)
    WHERE step < 20)
SELECT entity, id, score FROM scores WHERE step = 20
