-- An expression: allergy risk, null without fine dust or ozone.
CASE WHEN pm2_5 + ozone IS NOT NULL
THEN least(1, greatest(0, pm2_5 / 35)) * 25
    + least(1, greatest(0, ozone / 70)) * 15
    + least(1, greatest(0, {{pollen_mean}} / 200)) * 60
END
