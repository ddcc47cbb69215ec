-- uses: declared_values
WITH judged AS (
    SELECT *, CASE
        WHEN json_kind = 'NULL' THEN if(is_optional, NULL, 'required')
        WHEN NOT CASE
            WHEN kind = 'object' THEN json_kind = 'OBJECT'
            WHEN kind = 'list' THEN json_kind = 'ARRAY'
            WHEN kind = 'str' THEN json_kind = 'VARCHAR'
            WHEN json_kind = 'BOOLEAN' THEN true
            WHEN json_kind IN ('OBJECT', 'ARRAY') THEN false
            WHEN json_kind = 'VARCHAR' THEN regexp_full_match(text, if(kind = 'int',
                ' *[+-]?[0-9]+(\.0+)? *', '(?i)0|1|t|f|y|n|true|false|yes|no|on|off'))
            WHEN kind = 'int' THEN text::DOUBLE % 1 = 0
            ELSE text::DOUBLE IN (0, 1)
        END THEN 'type'
        WHEN ends_with(path, '.base_stat') AND text <> 'true'
            AND coalesce(TRY_CAST(text AS DOUBLE), 0) NOT BETWEEN 1 AND 255 THEN 'range'
    END AS rule_name
    FROM declared_values)
SELECT response_id, entity, field_path, rule_name FROM judged WHERE rule_name IS NOT NULL
