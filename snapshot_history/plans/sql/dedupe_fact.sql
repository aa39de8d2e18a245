-- The distinct rows of the fact over all 46 columns.
SELECT DISTINCT * FROM station_tracking_fact
