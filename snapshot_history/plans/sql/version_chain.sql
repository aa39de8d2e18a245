-- Each published version with its position and its neighbours in the station's chain.
SELECT UNQ_ID_SRC_STM,
       CAST(row_number() OVER w AS INTEGER) AS version_no,
       RBS_KEY,
       lag(RBS_KEY) OVER w AS prev_rbs_key,
       lead(RBS_KEY) OVER w AS next_rbs_key,
       CAST(date_diff('day', lag(END_DT) OVER w, EFF_DT) AS INTEGER) AS days_since_prev
FROM station_dimension_prev
WHERE UNQ_ID_SRC_STM IS NOT NULL
WINDOW w AS (PARTITION BY UNQ_ID_SRC_STM
             ORDER BY EFF_DT NULLS FIRST, RBS_KEY NULLS FIRST, CNTRL_HASH NULLS FIRST, END_DT NULLS FIRST)
