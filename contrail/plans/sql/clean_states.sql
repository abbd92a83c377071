SELECT * FROM (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY icao24, api_timestamp
    ORDER BY (latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude)),
             TRY_CAST(ingested_at AS TIMESTAMPTZ) DESC NULLS LAST, icao24 NULLS FIRST, callsign NULLS FIRST, origin_country NULLS FIRST, time_position NULLS FIRST, last_contact NULLS FIRST, longitude NULLS FIRST, latitude NULLS FIRST, baro_altitude NULLS FIRST, on_ground NULLS FIRST, velocity NULLS FIRST, true_track NULLS FIRST, vertical_rate NULLS FIRST, sensors NULLS FIRST, geo_altitude NULLS FIRST, squawk NULLS FIRST, spi NULLS FIRST, position_source NULLS FIRST, category NULLS FIRST, api_timestamp NULLS FIRST, ingested_at NULLS FIRST, ingest_date NULLS FIRST, ingest_hour NULLS FIRST) AS rn
  FROM live_states
) d WHERE rn = 1) c
WHERE icao24 IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude)
  AND longitude IS NOT NULL AND NOT isnan(longitude)
