-- uses: current_versions
SELECT * FROM current_versions WHERE id IS NOT NULL
