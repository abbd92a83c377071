SELECT p.latitude, p.longitude, n.icao AS airport_icao, n.km AS distance_km
FROM (
  SELECT DISTINCT CASE WHEN latitude = 0 THEN 0.0 ELSE latitude END AS latitude,
                  CASE WHEN longitude = 0 THEN 0.0 ELSE longitude END AS longitude
  FROM live_states WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
) p
LEFT JOIN LATERAL (
  SELECT a.icao, (12742.0 * asin(sqrt(least(1.0, pow(sin(radians(a.lat - p.latitude) / 2), 2) + cos(radians(p.latitude)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - p.longitude) / 2), 2))))) AS km
  FROM airports a ORDER BY km, a.ordinal LIMIT 1
) n ON n.km <= 50
