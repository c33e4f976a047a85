-- Size and freshness of the durable edit table.
SELECT count(*) AS write_rows, max(src_updated_at) AS latest_source_update, max(synced_at) AS latest_bridge_sync FROM employee_app_changes
