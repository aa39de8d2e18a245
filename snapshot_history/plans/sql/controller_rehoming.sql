-- Each move of a station to another controller; station-days with two or more
-- distinct values are skipped, NULL is a value, missed days are stepped over.
WITH per_day AS (
    SELECT UNQ_ID_SRC_STM, FCT_DT, min(CNTLR_KEY) AS v
    FROM (SELECT DISTINCT UNQ_ID_SRC_STM, FCT_DT, CNTLR_KEY
          FROM station_tracking_fact WHERE UNQ_ID_SRC_STM IS NOT NULL)
    GROUP BY UNQ_ID_SRC_STM, FCT_DT
    HAVING count(*) = 1
), linked AS (
    SELECT *, lag(v) OVER w AS prev_v, lag(FCT_DT) OVER w AS prev_day
    FROM per_day
    WINDOW w AS (PARTITION BY UNQ_ID_SRC_STM ORDER BY FCT_DT)
)
SELECT UNQ_ID_SRC_STM, FCT_DT AS change_dt, prev_v AS from_controller, v AS to_controller
FROM linked
WHERE prev_day IS NOT NULL AND prev_v IS DISTINCT FROM v
