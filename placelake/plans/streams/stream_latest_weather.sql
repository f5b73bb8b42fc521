SELECT * FROM area_weather
