SELECT DISTINCT uid, lat, lon, aqi, measured_at, station FROM decoded_messages WHERE timely
