WITH hours AS (
    SELECT location_id, valid_at, {{pollens_reported}} AS reported, {{pollen_mean}} AS pollen
    FROM {{current_air}}
),
offers AS (
    SELECT d.location_id, valid_at, other_id AS donor_id, distance_km, pollen AS borrowed_pollen_mean
    FROM {{site_distances}} d JOIN hours ON hours.location_id = other_id
    WHERE distance_km <= 30 AND reported > 0
)
SELECT location_id, valid_at, donor_id, distance_km, borrowed_pollen_mean
FROM hours LEFT JOIN offers USING (location_id, valid_at)
WHERE reported = 0
QUALIFY row_number() OVER (
    PARTITION BY location_id, valid_at ORDER BY round(distance_km, 6), donor_id) = 1
