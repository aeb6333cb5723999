-- The daily channel mart.
-- uses: mart_incremental_refresh
SELECT * EXCLUDE (last_loaded_at) FROM mart_incremental_refresh
