WITH hours AS {{current_conditions}}
SELECT h.location_id, h.valid_at, good.valid_at AS next_good_at, good.date AS next_good_local,
       good.planting_readiness AS next_good_readiness,
       (epoch_us(good.valid_at) - epoch_us(h.valid_at)) / 3600e6 AS wait_hours
FROM hours h
ASOF LEFT JOIN (SELECT * FROM hours WHERE best_overall_day_flag = 1) good
    ON good.location_id = h.location_id AND h.valid_at <= good.valid_at
