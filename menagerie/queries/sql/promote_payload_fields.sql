-- uses: dim_creature, boolean_words
SELECT dim_creature.*,
    meaning AS is_default,
    CASE WHEN json_type(raw_payload, '$.sprite') = 'VARCHAR' THEN raw_payload ->> '$.sprite'
        WHEN json_type(raw_payload, '$.sprite.front') = 'VARCHAR' THEN raw_payload ->> '$.sprite.front'
    END AS sprite_path,
    CASE WHEN json_type(raw_payload, '$.catch_odds') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (raw_payload ->> '$.catch_odds')::DOUBLE
    END AS catch_odds
FROM dim_creature
JOIN creature_versions ON id = creature_id
LEFT JOIN boolean_words ON word = lower(raw_payload ->> '$.is_default')
