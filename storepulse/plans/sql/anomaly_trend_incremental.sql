SELECT *
FROM corrected_trend
