-- Active published versions rolled up by region, country and technology, with subtotal levels.
SELECT CAST(grouping(c.RGN_NM) + grouping(c.CNTRY_CD) + grouping(d.TCHNLGY_CD) AS INTEGER) AS level,
       c.RGN_NM, c.CNTRY_CD, d.TCHNLGY_CD, CAST(count(*) AS BIGINT) AS n_versions
FROM station_dimension_prev d
LEFT JOIN country_reference c ON c.CNTRY_KEY = d.CNTRY_KEY
WHERE d.ACTV_F = 'Y'
GROUP BY ROLLUP (c.RGN_NM, c.CNTRY_CD, d.TCHNLGY_CD)
