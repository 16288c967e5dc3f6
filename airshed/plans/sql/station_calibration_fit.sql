SELECT uid,
    count(*) AS pairs,
    regr_slope(pm2_5, number) AS slope,
    regr_intercept(pm2_5, number) AS intercept,
    regr_r2(pm2_5, number) AS r_squared
FROM cell_readings
JOIN hourly_values AS grid
    ON grid.lat = cell_lat AND grid.lon = cell_lon AND hour_start = date_trunc('hour', measured_at)
GROUP BY uid
HAVING count(*) >= 24 AND min(number) < max(number) AND min(pm2_5) < max(pm2_5)
