-- uses: report_top_attack_type, report_heaviest_creatures, report_attack_defense_ratio
WITH headings(section_no, cells) AS (VALUES
    (1, ['Type', 'Total Creatures', 'Average Attack']),
    (2, ['Creature', 'Weight (hectograms)', 'Primary Type']),
    (3, ['Creature', 'Primary Type', 'Attack', 'Defense', 'Attack/Defense Ratio'])),
answers(section_no, rank_no, cells) AS (
    SELECT 1, 1, [type_name, total_creatures::VARCHAR, printf('%.2f', avg_attack)]
    FROM report_top_attack_type
    UNION ALL
    SELECT 2, rank_no, [creature_name, weight::VARCHAR, primary_type]
    FROM report_heaviest_creatures
    UNION ALL
    SELECT 3, rank_no, [creature_name, primary_type, stat_attack::VARCHAR, stat_defense::VARCHAR,
        printf('%.2f', ratio)]
    FROM report_attack_defense_ratio),
shown AS (FROM headings SEMI JOIN answers USING (section_no)),
table_rows(section_no, line_no, cells) AS (
    SELECT section_no, 1, cells FROM shown
    UNION ALL SELECT section_no, 2, ['---' FOR cell IN cells] FROM shown
    UNION ALL SELECT section_no, rank_no + 2, cells FROM answers)
SELECT section_no, line_no,
    '| ' || array_to_string([coalesce(cell, 'NULL') FOR cell IN cells], ' | ') || ' |' AS line_text
FROM table_rows
UNION ALL
SELECT section_no, 1, '_No data available._' FROM headings ANTI JOIN answers USING (section_no)
