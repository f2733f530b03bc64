-- uses: kpi_sales_achievement, kpi_sales_conversion, kpi_vendor_on_time, kpi_budget_adherence, kpi_slow_moving_share
SELECT 'sales_achievement' AS kpi, * FROM kpi_sales_achievement
UNION ALL SELECT 'sales_conversion', * FROM kpi_sales_conversion
UNION ALL SELECT 'vendor_on_time', * FROM kpi_vendor_on_time
UNION ALL SELECT 'budget_adherence', * FROM kpi_budget_adherence
UNION ALL SELECT 'slow_moving_share', * FROM kpi_slow_moving_share
