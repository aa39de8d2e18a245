-- Incidents per controller, from the days on which at least one of its stations is missing.
WITH days AS (
    SELECT UNQ_ID_SRC_STM, FCT_DT, min(CNTLR_KEY) AS CNTLR_KEY
    FROM station_tracking_fact
    WHERE UNQ_ID_SRC_STM IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT UNQ_ID_SRC_STM, CNTLR_KEY, FCT_DT + 1 AS gap_start,
           lead(FCT_DT) OVER (PARTITION BY UNQ_ID_SRC_STM ORDER BY FCT_DT) - 1 AS gap_end
    FROM days
), known AS (
    SELECT * FROM gaps WHERE gap_end >= gap_start AND CNTLR_KEY IS NOT NULL
), linked AS (
    SELECT *, max(gap_end) OVER (PARTITION BY CNTLR_KEY ORDER BY gap_start, gap_end, UNQ_ID_SRC_STM
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM known
), numbered AS (
    SELECT *, sum(CASE WHEN reached >= gap_start THEN 0 ELSE 1 END)
                  OVER (PARTITION BY CNTLR_KEY ORDER BY gap_start, gap_end, UNQ_ID_SRC_STM
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS incident
    FROM linked
), missing AS (
    SELECT CNTLR_KEY, incident, UNQ_ID_SRC_STM,
           unnest(generate_series(CAST(gap_start AS TIMESTAMP), CAST(gap_end AS TIMESTAMP), INTERVAL 1 DAY)) AS day
    FROM numbered
), per_day AS (
    SELECT CNTLR_KEY, incident, day, count(*) AS stations FROM missing GROUP BY ALL
), per_incident AS (
    SELECT CNTLR_KEY, incident, CAST(min(day) AS DATE) AS start_dt, CAST(max(day) AS DATE) AS end_dt,
           CAST(sum(stations) AS BIGINT) AS station_days, CAST(max(stations) AS BIGINT) AS peak_stations
    FROM per_day GROUP BY ALL
)
SELECT CNTLR_KEY, start_dt, end_dt, count(DISTINCT UNQ_ID_SRC_STM) AS n_stations, station_days, peak_stations
FROM per_incident JOIN numbered USING (CNTLR_KEY, incident)
GROUP BY ALL
