-- uses: contract_violations
SELECT entity, path AS field_path,
    CASE json_kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number'
    END AS found_kind,
    kind AS declared_kind, count(*) AS value_count, count(DISTINCT response_id) AS response_count
FROM declared_values
ANTI JOIN contract_violations USING (response_id)
WHERE json_kind <> 'NULL' AND CASE kind
    WHEN 'int' THEN NOT regexp_full_match(content::VARCHAR, '-?[0-9]+')
    WHEN 'bool' THEN json_kind <> 'BOOLEAN'
END
GROUP BY ALL
