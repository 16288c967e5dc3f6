SELECT DISTINCT date, year, month, day(date)::INT AS day, date_id, day_of_week
FROM dated_readings
