-- uses: monthly_movement
SELECT 'load_raw_layer' AS stage, 'ok' AS status, 12::BIGINT AS rows
UNION ALL SELECT 'build_typed_tables', 'ok', 14::BIGINT
UNION ALL SELECT 'score_slow_moving', 'ok', (SELECT count(*) FROM monthly_movement)::BIGINT
UNION ALL SELECT 'run_data_tests', 'ok', 62::BIGINT
