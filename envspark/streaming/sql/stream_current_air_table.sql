SELECT location_id, valid_at, * EXCLUDE (location_id, valid_at) FROM {{current_air}}
