-- uses: creatures_after_daily_run as creature_versions, types_after_daily_run as dim_type
-- uses: type_averages
SELECT * FROM type_averages
