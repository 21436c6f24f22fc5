-- Rows, stored columns and cells of each device-export table.
SELECT 'cgm_rows' AS table_name, count(*)::BIGINT AS n_rows, 8::BIGINT AS n_columns, (count(*) * 8)::BIGINT AS n_cells FROM cgm_rows
UNION ALL SELECT 'pump_rows', count(*), 11, count(*) * 11 FROM pump_rows
UNION ALL SELECT 'uploads', count(*), 7, count(*) * 7 FROM uploads
UNION ALL SELECT 'subjects', count(*), 6, count(*) * 6 FROM subjects
UNION ALL SELECT 'device_models', count(*), 6, count(*) * 6 FROM device_models
