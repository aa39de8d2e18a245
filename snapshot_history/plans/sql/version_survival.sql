-- Per vendor, the share of station configurations that outlast each length (Kaplan-Meier).
WITH items AS (
    SELECT UNQ_ID_SRC_STM, FCT_DT, CNTRL_HASH, min(VNDR_NM) AS vendor
    FROM station_tracking_fact
    WHERE UNQ_ID_SRC_STM IS NOT NULL AND upper(trim(RBS_NM)) IS DISTINCT FROM 'TBD'
    GROUP BY ALL
), flagged AS (
    SELECT *, CASE WHEN lag(CNTRL_HASH) OVER w = CNTRL_HASH AND FCT_DT - lag(FCT_DT) OVER w <= 1 THEN 0 ELSE 1 END AS starts
    FROM items
    WINDOW w AS (PARTITION BY UNQ_ID_SRC_STM ORDER BY FCT_DT, CNTRL_HASH)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY UNQ_ID_SRC_STM ORDER BY FCT_DT, CNTRL_HASH) AS run
    FROM flagged
), runs AS (
    SELECT min(vendor) AS vendor, min(FCT_DT) AS first_dt, max(FCT_DT) AS last_dt
    FROM numbered
    GROUP BY UNQ_ID_SRC_STM, run
), known AS (
    SELECT vendor, last_dt - first_dt + 1 AS len, last_dt < (SELECT max(FCT_DT) FROM station_tracking_fact) AS ended
    FROM runs
    WHERE first_dt > (SELECT min(FCT_DT) FROM station_tracking_fact)
), ends AS (
    SELECT DISTINCT vendor, len FROM known WHERE ended
), counted AS (
    SELECT e.vendor, e.len, count(*) FILTER (k.len >= e.len) AS n_at_risk, count(*) FILTER (k.len = e.len AND k.ended) AS n_ended
    FROM ends e JOIN known k ON k.vendor IS NOT DISTINCT FROM e.vendor
    GROUP BY ALL
)
SELECT vendor AS VNDR_NM, CAST(len AS INTEGER) AS length_days, n_at_risk, n_ended,
       product(1 - n_ended / n_at_risk) OVER (PARTITION BY vendor ORDER BY len) AS survival
FROM counted
