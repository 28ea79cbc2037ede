SELECT run_no, model, status, if(status = 'built', row_count, NULL) AS row_count
FROM (
    VALUES (1, 'marts', 'missing_input'), (2, 'staging', 'built'), (3, 'marts', 'built')
) AS runs (run_no, schema_name, status)
JOIN ${warehouse_run} USING (schema_name)
