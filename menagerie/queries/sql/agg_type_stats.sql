-- uses: current_creature_versions as creature_versions, dim_type, type_averages
SELECT * FROM type_averages
