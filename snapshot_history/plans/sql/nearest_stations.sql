-- Every pair of stations on the latest day, ranked by great-circle distance.
WITH positions AS (
    SELECT DISTINCT UNQ_ID_SRC_STM, CAST(LTT AS DOUBLE) AS lat, CAST(LGT AS DOUBLE) AS lng
    FROM station_tracking_fact
    WHERE FCT_DT = (SELECT max(FCT_DT) FROM station_tracking_fact) AND UNQ_ID_SRC_STM IS NOT NULL
      AND NOT isnan(LTT) AND NOT isnan(LGT) AND abs(LTT) <= 90 AND abs(LGT) <= 180 AND NOT (LTT = 0 AND LGT = 0)
), stations AS (
    SELECT UNQ_ID_SRC_STM, min(lat) AS lat, min(lng) AS lng
    FROM positions GROUP BY UNQ_ID_SRC_STM HAVING count(*) = 1
), pairs AS (
    SELECT a.UNQ_ID_SRC_STM, b.UNQ_ID_SRC_STM AS neighbour,
           2 * 6371.0 * asin(least(1.0, sqrt(
               pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) AS distance_km
    FROM stations a JOIN stations b ON a.UNQ_ID_SRC_STM <> b.UNQ_ID_SRC_STM
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY UNQ_ID_SRC_STM ORDER BY distance_km, neighbour) AS INTEGER) AS rank
    FROM pairs
)
SELECT UNQ_ID_SRC_STM, rank, neighbour, distance_km FROM ranked WHERE rank <= 5
