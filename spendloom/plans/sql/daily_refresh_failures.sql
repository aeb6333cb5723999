-- The failed checks of the tables that were not skipped.
-- uses: tenant_check_failures, daily_refresh_gate
SELECT tenant_check_failures.*
FROM tenant_check_failures JOIN daily_refresh_gate USING (tenant, table_name)
WHERE status = 'failed'
