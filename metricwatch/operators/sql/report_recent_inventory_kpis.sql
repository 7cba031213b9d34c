-- The 30 latest inventory KPI days.
SELECT * FROM inventory_daily_kpis ORDER BY Date DESC LIMIT 30
