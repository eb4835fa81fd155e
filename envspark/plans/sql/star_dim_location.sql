SELECT row_number() OVER (ORDER BY location_id) AS env_id, location_id,
       IF(isnan(latitude), NULL, latitude) AS latitude,
       IF(isnan(longitude), NULL, longitude) AS longitude,
       left(location_name, 100) AS location_name,
       length(location_name) > 100 IS TRUE AS name_was_cut
FROM locations
