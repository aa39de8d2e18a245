-- Share of days each station reported per calendar month of its span from first to last report,
-- months without any report included.
WITH spans AS (
    SELECT UNQ_ID_SRC_STM, min(CNTRY_CD) AS CNTRY_CD, min(FCT_DT) AS first_seen, max(FCT_DT) AS last_seen
    FROM station_tracking_fact WHERE UNQ_ID_SRC_STM IS NOT NULL
    GROUP BY UNQ_ID_SRC_STM
), months AS (
    SELECT s.*, CAST(m AS DATE) AS month_start
    FROM spans s,
         unnest(generate_series(date_trunc('month', s.first_seen), date_trunc('month', s.last_seen),
                                INTERVAL 1 MONTH)) AS t(m)
), reported AS (
    SELECT UNQ_ID_SRC_STM, CAST(date_trunc('month', FCT_DT) AS DATE) AS month_start,
           count(DISTINCT FCT_DT) AS days_reported
    FROM station_tracking_fact WHERE UNQ_ID_SRC_STM IS NOT NULL
    GROUP BY ALL
)
SELECT m.UNQ_ID_SRC_STM, m.CNTRY_CD, strftime(m.month_start, '%Y-%m') AS month,
       CAST(coalesce(r.days_reported, 0) AS BIGINT) AS days_reported,
       CAST(date_diff('day', greatest(m.month_start, m.first_seen),
                      least(last_day(m.month_start), m.last_seen)) + 1 AS INTEGER) AS span_days,
       coalesce(r.days_reported, 0) / (date_diff('day', greatest(m.month_start, m.first_seen),
                                                 least(last_day(m.month_start), m.last_seen)) + 1) AS ratio
FROM months m
LEFT JOIN reported r ON r.UNQ_ID_SRC_STM = m.UNQ_ID_SRC_STM AND r.month_start = m.month_start
