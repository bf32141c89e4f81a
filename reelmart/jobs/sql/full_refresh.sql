SELECT 'load' AS stage, table_name AS item, row_count, 'ok' AS status FROM ${column_profile} GROUP BY ALL
UNION ALL SELECT 'build', model_name, row_count, 'ok' FROM ${build_models}
UNION ALL SELECT 'test', concat_ws('.', table_name, column_name, check_name), failures, status FROM ${check_suite}
