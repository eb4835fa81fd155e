-- The accepted lines of air files, each measure as text; null if empty or absent.
SELECT location_id, run_at, line_no, date,
       nullif(cells[list_position(names, 'pm10')], '') AS pm10,
       nullif(cells[list_position(names, 'pm2_5')], '') AS pm2_5,
       nullif(cells[list_position(names, 'carbon_monoxide')], '') AS carbon_monoxide,
       nullif(cells[list_position(names, 'ozone')], '') AS ozone,
       nullif(cells[list_position(names, 'nitrogen_dioxide')], '') AS nitrogen_dioxide,
       nullif(cells[list_position(names, 'sulphur_dioxide')], '') AS sulphur_dioxide,
       nullif(cells[list_position(names, 'us_aqi')], '') AS us_aqi,
       nullif(cells[list_position(names, 'us_aqi_pm2_5')], '') AS us_aqi_pm2_5,
       nullif(cells[list_position(names, 'us_aqi_pm10')], '') AS us_aqi_pm10,
       nullif(cells[list_position(names, 'us_aqi_nitrogen_dioxide')], '') AS us_aqi_nitrogen_dioxide,
       nullif(cells[list_position(names, 'us_aqi_carbon_monoxide')], '') AS us_aqi_carbon_monoxide,
       nullif(cells[list_position(names, 'us_aqi_ozone')], '') AS us_aqi_ozone,
       nullif(cells[list_position(names, 'us_aqi_sulphur_dioxide')], '') AS us_aqi_sulphur_dioxide,
       nullif(cells[list_position(names, 'grass_pollen')], '') AS grass_pollen,
       nullif(cells[list_position(names, 'ragweed_pollen')], '') AS ragweed_pollen,
       nullif(cells[list_position(names, 'olive_pollen')], '') AS olive_pollen,
       nullif(cells[list_position(names, 'mugwort_pollen')], '') AS mugwort_pollen,
       nullif(cells[list_position(names, 'birch_pollen')], '') AS birch_pollen,
       nullif(cells[list_position(names, 'alder_pollen')], '') AS alder_pollen
FROM {{csv_data_lines}}
WHERE feed = 'air' AND reason IS NULL
