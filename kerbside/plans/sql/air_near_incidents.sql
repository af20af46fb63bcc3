WITH stations AS (
    SELECT * FROM ${trusted_air_days} WHERE abs(latitud) <= 90 AND abs(longitud) <= 180
), near AS (
    SELECT day, nom_estacio, incident_id,
           2 * 6371000 * asin(least(1, sqrt(
               sin(radians(lat - latitud) / 2) ** 2
               + cos(radians(lat)) * cos(radians(latitud)) * sin(radians(lon - longitud) / 2) ** 2
           ))) AS distance
    FROM stations
    JOIN (FROM ${trusted_incident_points} WHERE abs(lat) <= 90 AND abs(lon) <= 180) ON day = point_time::DATE
    WHERE distance <= 500
)
SELECT day, nom_estacio, average_contaminant,
       count(distance) AS nearby_points,
       count(DISTINCT incident_id) AS nearby_incidents,
       min(distance) AS nearest_m
FROM stations LEFT JOIN near USING (day, nom_estacio)
GROUP BY ALL
