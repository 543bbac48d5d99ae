-- The live table equals daily traffic over all history.
SELECT * FROM ${all_daily_traffic}
