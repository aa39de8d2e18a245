-- The runs of every load day's state, computed anew for each, then merged over unbroken load days.
WITH loads AS (
    SELECT PPN_DT AS load_day, row_number() OVER (ORDER BY PPN_DT) AS n
    FROM (SELECT DISTINCT PPN_DT FROM station_tracking_fact)
), items AS (
    SELECT UNQ_ID_SRC_STM, FCT_DT, CNTRL_HASH, min(PPN_DT) AS known
    FROM station_tracking_fact WHERE UNQ_ID_SRC_STM IS NOT NULL GROUP BY ALL
), states AS (
    SELECT n, load_day, UNQ_ID_SRC_STM, FCT_DT, CNTRL_HASH,
           coalesce(lag(CNTRL_HASH) OVER w = CNTRL_HASH AND FCT_DT - lag(FCT_DT) OVER w <= 1, false) AS continues
    FROM loads JOIN items ON known <= load_day
    WINDOW w AS (PARTITION BY n, UNQ_ID_SRC_STM ORDER BY FCT_DT, CNTRL_HASH)
), numbered AS (
    SELECT *, sum(CASE WHEN continues THEN 0 ELSE 1 END)
                  OVER (PARTITION BY n, UNQ_ID_SRC_STM ORDER BY FCT_DT, CNTRL_HASH
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM states
), versions AS (
    SELECT n, load_day, UNQ_ID_SRC_STM, run, min(FCT_DT) AS EFF_DT, min(CNTRL_HASH) AS CNTRL_HASH, max(FCT_DT) AS last_day
    FROM numbered GROUP BY ALL
), series AS (
    SELECT *, n - row_number() OVER (PARTITION BY UNQ_ID_SRC_STM, EFF_DT, CNTRL_HASH ORDER BY n) AS serie FROM versions
)
SELECT UNQ_ID_SRC_STM, EFF_DT, CNTRL_HASH, min(load_day) AS known_from,
       CASE WHEN max(n) < (SELECT max(n) FROM loads) THEN max(load_day) END AS known_to,
       UNQ_ID_SRC_STM || '-' || strftime(EFF_DT, '%Y%m%d') AS RBS_KEY, arg_max(last_day, n) AS last_seen
FROM series GROUP BY UNQ_ID_SRC_STM, EFF_DT, CNTRL_HASH, serie
