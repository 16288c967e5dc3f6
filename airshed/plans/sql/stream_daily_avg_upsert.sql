SELECT * EXCLUDE (date, year, month) FROM daily_means
