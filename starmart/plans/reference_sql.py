"""Reference SQL (DuckDB dialect) stating what the warehouse queries return.

These are tests of the Spark jobs, not an execution path: each constant is
a complete query over the raw tables registered as views under their own
names, written for clarity rather than speed.  Shared steps are CTE
fragments joined into each query's WITH clause.
"""

from __future__ import annotations

# One row per unique_id; parsed date (NULL when not month/day/four-digit year); NaN as NULL.
_MEASUREMENTS = """
m_raw AS (SELECT DISTINCT ON (unique_id) * FROM air_quality),
m AS (
  SELECT unique_id, indicator_id, name, geo_type_name, geo_place_name, published_at,
         start_date AS start_text,
         CASE WHEN regexp_matches(start_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND NOT ends_with(start_date, '/0000')
              THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END AS d,
         CASE WHEN isnan(data_value) THEN NULL ELSE data_value END AS v
  FROM m_raw)"""

_STAGED = _MEASUREMENTS + """,
staged AS (
  SELECT CAST(year(d) AS INTEGER) AS year, name, geo_place_name,
         CAST(COALESCE(SUM(CAST(v AS DECIMAL(38, 9))), 0) AS DOUBLE) AS data_value
  FROM m WHERE d IS NOT NULL AND geo_type_name IS DISTINCT FROM 'Borough'
  GROUP BY ALL)"""

_LOCATION = """
loc AS (
  SELECT CAST(999 + ROW_NUMBER() OVER (ORDER BY line_no) AS BIGINT) AS location_id,
         zip, borough, neighborhood
  FROM (SELECT DISTINCT ON (zip) * FROM zip_neighborhoods ORDER BY zip, line_no))"""

_INDICATOR = """
ind AS (
  SELECT CAST(49 + ROW_NUMBER() OVER (ORDER BY min(year), name) AS BIGINT) AS air_quality_id,
         name AS air_quality_name
  FROM staged GROUP BY name)"""

_LEVELS = """
levels AS (
  SELECT geo_place_name AS neighborhood, name, year, data_value AS level FROM staged
  WHERE geo_place_name IN (SELECT neighborhood FROM loc WHERE neighborhood IS NOT NULL))"""

_TREES = """
recent AS (
  SELECT tree_id, zipcode, status, health, borough, created_at,
         CASE WHEN regexp_matches(created_at, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') AND NOT ends_with(created_at, '/0000')
              THEN CAST(try_strptime(created_at, '%m/%d/%Y') AS DATE) END AS d
  FROM (SELECT DISTINCT ON (tree_id) * FROM tree_census)),
old AS (
  SELECT objectid, cen_year, zipcode, status FROM tree_census_old
  WHERE cen_year IS DISTINCT FROM 0 AND zipcode IS DISTINCT FROM 0),
base AS (
  SELECT zip, year, sum(c) AS c FROM (
    SELECT zipcode AS zip, CAST(year(d) AS INTEGER) AS year, count(*) AS c FROM recent
    WHERE zipcode IS NOT NULL AND d IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT zipcode, cen_year, count(objectid) FROM old WHERE zipcode IS NOT NULL GROUP BY ALL)
  GROUP BY zip, year),
carried AS (
  SELECT zip, CAST(y AS INTEGER) AS year, c FROM base, range(2007, 2015) t(y) WHERE base.year = 2006
  UNION ALL
  SELECT zip, CAST(y AS INTEGER), c FROM base, range(2016, 2019) t(y) WHERE base.year = 2015),
tc AS (
  SELECT zip, year, CAST(c AS BIGINT) AS tree_count FROM carried
  UNION ALL
  SELECT zip, year, CAST(sum(c) AS BIGINT) FROM base
  WHERE NOT EXISTS (SELECT 1 FROM carried WHERE carried.zip = base.zip AND carried.year = base.year)
  GROUP BY zip, year)"""

_POPULATION = """
pl AS (SELECT DISTINCT ON (zip_code) * FROM zip_population ORDER BY zip_code, line_no),
pop AS (
  SELECT zip_code AS zip, CAST(y AS INTEGER) AS year,
         CASE y WHEN 2010 THEN y_2010 WHEN 2011 THEN y_2011 WHEN 2012 THEN y_2012
                WHEN 2013 THEN y_2013 WHEN 2014 THEN y_2014 WHEN 2015 THEN y_2015
                WHEN 2016 THEN y_2016 WHEN 2017 THEN y_2017 WHEN 2018 THEN y_2018 END AS population
  FROM pl, range(2010, 2019) t(y))"""

_STATIONS = """
rep AS (
  SELECT station_id, request_id, requested_at, response.address.postcode AS postcode
  FROM geocode_responses WHERE http_status = 200 AND response IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY requested_at DESC, request_id DESC) = 1),
sc AS (
  SELECT CAST(postcode AS BIGINT) AS zip, CAST(count(*) AS BIGINT) AS train_count FROM rep
  WHERE station_id IN (SELECT station_id FROM stations) AND regexp_matches(postcode, '^[0-9]{5}$')
  GROUP BY 1)"""

_FACT = """
fact AS (
  SELECT l.location_id, s.year, i.air_quality_id, s.data_value AS pollution_level,
         t.tree_count, c.train_count, CAST(p.population AS BIGINT) AS population_count
  FROM staged s
  JOIN loc l ON s.geo_place_name = l.neighborhood
  JOIN ind i ON i.air_quality_name = s.name
  JOIN tc t ON t.zip = l.zip AND t.year = s.year
  JOIN sc c ON c.zip = l.zip
  JOIN pop p ON p.zip = l.zip AND p.year = s.year AND p.population IS NOT NULL)"""

_WAREHOUSE = ",".join([_STAGED, _LOCATION, _INDICATOR, _TREES, _POPULATION, _STATIONS, _FACT])


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


STAGE_AIR_QUALITY = _with(_STAGED) + "SELECT * FROM staged"

LOCATION_DIM = _with(_LOCATION) + "SELECT * FROM loc"

INDICATOR_DIM = _with(_STAGED, _INDICATOR) + "SELECT * FROM ind"

STAGE_TREE_COUNTS = _with(_TREES) + "SELECT zip, year, tree_count FROM tc"

STAGE_POPULATION = _with(_POPULATION) + "SELECT zip, year, population FROM pop"

STAGE_STATION_COUNTS = _with(_STATIONS) + "SELECT zip, train_count FROM sc"

BUILD_FACT = _with(_WAREHOUSE) + "SELECT * FROM fact"

UNPIVOT_POPULATION = """
SELECT line_no, zip_code AS zip, CAST(y AS INTEGER) AS year,
       CASE y WHEN 2010 THEN y_2010 WHEN 2011 THEN y_2011 WHEN 2012 THEN y_2012
              WHEN 2013 THEN y_2013 WHEN 2014 THEN y_2014 WHEN 2015 THEN y_2015
              WHEN 2016 THEN y_2016 WHEN 2017 THEN y_2017 WHEN 2018 THEN y_2018 END AS population
FROM zip_population, range(2010, 2019) t(y)"""

FACT_KEEP_UNMATCHED = _with(_WAREHOUSE) + """
SELECT l.location_id, s.year, i.air_quality_id, s.data_value AS pollution_level,
       t.tree_count, c.train_count, CAST(p.population AS BIGINT) AS population_count
FROM staged s
JOIN loc l ON s.geo_place_name = l.neighborhood
JOIN ind i ON i.air_quality_name = s.name
LEFT JOIN tc t ON t.zip = l.zip AND t.year = s.year
LEFT JOIN sc c ON c.zip = l.zip
LEFT JOIN pop p ON p.zip = l.zip AND p.year = s.year
WHERE s.year BETWEEN 2010 AND 2018"""

VALIDATE_FACT = _with(_WAREHOUSE) + """
SELECT 'duplicate_grain' AS check_name,
       CAST(COALESCE((SELECT sum(n - 1) FROM (SELECT count(*) AS n FROM fact
                      GROUP BY location_id, year, air_quality_id)), 0) AS BIGINT) AS failures
UNION ALL SELECT 'orphan_location', CAST(count(*) AS BIGINT) FROM fact
  WHERE location_id NOT IN (SELECT location_id FROM loc)
UNION ALL SELECT 'orphan_indicator', CAST(count(*) AS BIGINT) FROM fact
  WHERE air_quality_id NOT IN (SELECT air_quality_id FROM ind)
UNION ALL SELECT 'orphan_year', CAST(count(*) AS BIGINT) FROM fact WHERE year NOT BETWEEN 2010 AND 2018
UNION ALL SELECT 'null_measure', CAST(count(*) AS BIGINT) FROM fact
  WHERE pollution_level IS NULL OR tree_count IS NULL OR train_count IS NULL OR population_count IS NULL"""

_PROFILE = """
profile AS (
  SELECT l.neighborhood, f.year, i.air_quality_name AS name, max(f.pollution_level) AS pollution_level,
         CAST(sum(f.population_count) AS BIGINT) AS population, CAST(sum(f.train_count) AS BIGINT) AS train_count,
         CAST(sum(f.tree_count) AS BIGINT) AS tree_count, CAST(count(*) AS BIGINT) AS zips
  FROM fact f JOIN loc l USING (location_id) JOIN ind i USING (air_quality_id)
  GROUP BY ALL)"""

NEIGHBORHOOD_YEAR_PROFILE = _with(_WAREHOUSE, _PROFILE) + "SELECT * FROM profile"

KPI_FACTOR_ASSOCIATION = _with(_WAREHOUSE, _PROFILE) + """,
long AS (
  SELECT name, pollution_level AS y, 'population' AS factor, CAST(population AS DOUBLE) AS x FROM profile
  UNION ALL SELECT name, pollution_level, 'train_count', CAST(train_count AS DOUBLE) FROM profile
  UNION ALL SELECT name, pollution_level, 'tree_count', CAST(tree_count AS DOUBLE) FROM profile)
SELECT name, factor, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(y, x) / (stddev_samp(y) * stddev_samp(x)) END AS correlation
FROM long GROUP BY ALL"""

KPI_POLLUTION_YOY = _with(_STAGED, _LOCATION, _LEVELS) + """,
city AS (SELECT name, year, avg(level) AS level FROM levels GROUP BY ALL)
SELECT c.name, c.year, c.level, c.level - p.level AS change,
       CASE WHEN p.level <> 0 THEN (c.level - p.level) / p.level END AS pct_change
FROM city c LEFT JOIN city p ON p.name = c.name AND p.year = c.year - 1
WHERE c.year BETWEEN 2015 AND 2018"""

KPI_TREES_BY_BOROUGH = _with(_LOCATION, _TREES) + """
SELECT l.borough, t.year, CAST(sum(t.tree_count) AS BIGINT) AS tree_count
FROM tc t JOIN loc l USING (zip) GROUP BY ALL"""

KPI_POPULATION_BY_BOROUGH = _with(_LOCATION, _POPULATION) + """
SELECT l.borough, p.year, CAST(sum(p.population) AS BIGINT) AS population
FROM pop p JOIN loc l USING (zip) GROUP BY ALL"""

KPI_STATIONS_BY_BOROUGH = _with(_LOCATION, _STATIONS) + """
SELECT l.borough, CAST(sum(c.train_count) AS BIGINT) AS train_count
FROM sc c JOIN loc l USING (zip) GROUP BY ALL"""

KPI_TRAFFIC_BY_BOROUGH = _with(_STAGED, _LOCATION, _LEVELS) + """
SELECT p.borough, lv.year, lv.name, avg(lv.level) AS level
FROM levels lv JOIN (SELECT DISTINCT neighborhood, borough FROM loc) p ON p.neighborhood = lv.neighborhood
WHERE lv.name IN ('Traffic density index', 'Vehicle miles traveled (cars)', 'Vehicle miles traveled (trucks)')
GROUP BY ALL"""

KPI_HEALTHY_TREES_BY_ZIP = _with(_TREES) + """
SELECT zipcode AS zip, CAST(count(*) FILTER (WHERE health = 'Good') AS BIGINT) AS healthy_tree_count
FROM recent WHERE zipcode IS NOT NULL GROUP BY 1"""

KPI_POPULATION_BY_ZIP = _with(_LOCATION, _POPULATION) + """
SELECT p.zip, l.borough, p.year, p.population FROM pop p JOIN loc l USING (zip)
WHERE p.population IS NOT NULL"""

WORST_NEIGHBORHOODS = _with(_STAGED, _LOCATION, _LEVELS) + """
SELECT name, year, CAST(rn AS INTEGER) AS rank, neighborhood, level FROM (
  SELECT *, row_number() OVER (PARTITION BY name, year ORDER BY level DESC, neighborhood) AS rn FROM levels)
WHERE rn <= 10"""

POLLUTION_RANK_IN_BOROUGH = _with(_STAGED, _LOCATION, _LEVELS) + """
SELECT p.borough, lv.name, lv.year, lv.neighborhood, lv.level,
       CAST(dense_rank() OVER (PARTITION BY p.borough, lv.name, lv.year ORDER BY lv.level DESC) AS INTEGER) AS rank
FROM levels lv JOIN (SELECT DISTINCT neighborhood, borough FROM loc) p ON p.neighborhood = lv.neighborhood"""

TREES_PER_CAPITA_BY_ZIP = _with(_TREES, _POPULATION) + """
SELECT t.zip, t.year, t.tree_count, p.population, 1000.0 * t.tree_count / p.population AS trees_per_1000
FROM tc t JOIN pop p USING (zip, year) WHERE p.population > 0"""

STATIONS_PER_CAPITA_BY_BOROUGH = _with(_LOCATION, _POPULATION, _STATIONS) + """,
b AS (SELECT DISTINCT borough FROM loc),
st AS (SELECT l.borough, sum(c.train_count) AS n FROM sc c JOIN loc l USING (zip) GROUP BY 1),
pp AS (SELECT l.borough, sum(p.population) AS pop FROM pop p JOIN loc l USING (zip) WHERE p.year = 2018 GROUP BY 1)
SELECT b.borough, CAST(COALESCE(st.n, 0) AS BIGINT) AS train_count, CAST(pp.pop AS BIGINT) AS population,
       CASE WHEN pp.pop <> 0 THEN 100000.0 * COALESCE(st.n, 0) / pp.pop END AS stations_per_100k
FROM b LEFT JOIN st USING (borough) LEFT JOIN pp USING (borough)"""

POPULATION_GROWTH_BY_ZIP = _with(_POPULATION) + """
SELECT zip_code AS zip, y_2010 AS pop_2010, y_2018 AS pop_2018, y_2018 - y_2010 AS change,
       CASE WHEN y_2010 <> 0 THEN CAST(y_2018 - y_2010 AS DOUBLE) / y_2010 END AS pct_change
FROM pl WHERE y_2010 IS NOT NULL AND y_2018 IS NOT NULL"""

TREE_CENSUS_CHANGE_BY_ZIP = _with(_TREES) + """
SELECT zip, t06 AS trees_2006, t15 AS trees_2015, t15 - t06 AS change FROM (
  SELECT zip, CAST(sum(CASE WHEN year = 2006 THEN c ELSE 0 END) AS BIGINT) AS t06,
         CAST(sum(CASE WHEN year = 2015 THEN c ELSE 0 END) AS BIGINT) AS t15
  FROM base WHERE year IN (2006, 2015) GROUP BY zip)
WHERE t06 > 0 OR t15 > 0"""

TREE_HEALTH_SHARE_BY_BOROUGH = _with(_TREES) + """
SELECT borough, CAST(count(*) AS BIGINT) AS alive_trees,
       CAST(count(*) FILTER (WHERE health = 'Good') AS BIGINT) AS good_trees,
       CAST(count(*) FILTER (WHERE health = 'Good') AS DOUBLE) / count(*) AS good_share
FROM recent WHERE status = 'Alive' GROUP BY 1"""

NEIGHBORHOOD_POLLUTION_CHANGE = _with(_STAGED, _LOCATION, _LEVELS) + """
SELECT a.neighborhood, a.name, a.level AS level_2010, b.level AS level_2018, b.level - a.level AS change,
       CASE WHEN a.level <> 0 THEN (b.level - a.level) / a.level END AS pct_change
FROM levels a JOIN levels b ON a.neighborhood = b.neighborhood AND a.name = b.name
WHERE a.year = 2010 AND b.year = 2018"""

POLLUTION_BY_ZIP = _with(_STAGED, _LOCATION) + """
SELECT l.zip, l.borough, l.neighborhood, s.year, s.name, s.data_value AS pollution_level
FROM staged s JOIN loc l ON s.geo_place_name = l.neighborhood"""

POLLUTION_TREND = _with(_STAGED, _LOCATION, _LEVELS) + """
SELECT neighborhood, name, CAST(count(*) AS BIGINT) AS n_years, regr_slope(level, year) AS slope,
       avg(level) + regr_slope(level, year) * (2010 - avg(year)) AS fit_2010
FROM levels WHERE year BETWEEN 2010 AND 2018 GROUP BY ALL HAVING count(*) >= 3"""

MEASUREMENT_REPEATS = """
SELECT unique_id, CAST(count(*) AS BIGINT) AS copies FROM air_quality GROUP BY 1 HAVING count(*) > 1"""

LATE_MEASUREMENTS = _with(_MEASUREMENTS) + """
SELECT unique_id, name, d AS start_date, published_at,
       CAST(date_diff('day', d, CAST(published_at AS DATE)) AS INTEGER) AS days_late
FROM m WHERE d IS NOT NULL AND date_diff('day', d, CAST(published_at AS DATE)) > 730"""

MEASUREMENT_COVERAGE = _with(_MEASUREMENTS) + """
SELECT name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT geo_place_name) AS BIGINT) AS places,
       CAST(min(year(d)) AS INTEGER) AS first_year, CAST(max(year(d)) AS INTEGER) AS last_year,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS missing_values
FROM m GROUP BY 1"""

_UNMATCHED = """
unmatched AS (
  SELECT geo_place_name AS place, CAST(count(*) AS BIGINT) AS rows FROM m
  WHERE (geo_type_name IS NULL OR geo_type_name = 'Neighborhood')
    AND NOT EXISTS (SELECT 1 FROM loc WHERE loc.neighborhood = m.geo_place_name)
  GROUP BY 1)"""

UNMATCHED_PLACE_NAMES = _with(_MEASUREMENTS, _LOCATION, _UNMATCHED) + "SELECT * FROM unmatched"

PLACE_NAME_VARIANTS = _with(_MEASUREMENTS, _LOCATION, _UNMATCHED) + """
SELECT u.place, h.neighborhood, u.rows FROM unmatched u
JOIN (SELECT DISTINCT neighborhood FROM loc WHERE neighborhood IS NOT NULL) h
  ON lower(regexp_replace(u.place, '^\\s+|\\s+$', '', 'g'))
   = lower(regexp_replace(h.neighborhood, '^\\s+|\\s+$', '', 'g'))"""

ZIPS_WITHOUT_POPULATION = _with(_LOCATION, _POPULATION) + """
SELECT l.zip, CAST(9 - count(p.population) AS INTEGER) AS years_missing
FROM loc l LEFT JOIN pop p ON p.zip = l.zip AND p.year BETWEEN 2010 AND 2018
GROUP BY l.zip HAVING count(p.population) < 9"""

INDICATORS_WITHOUT_LOCATIONS = _with(_STAGED, _LOCATION, _INDICATOR, _LEVELS) + """
SELECT air_quality_id, air_quality_name FROM ind WHERE air_quality_name NOT IN (SELECT name FROM levels)"""

QUARANTINE_MEASUREMENTS = _with(_MEASUREMENTS) + """
SELECT unique_id, start_text AS start_date,
       CASE WHEN d IS NULL THEN 'bad_date' ELSE 'missing_value' END AS reason
FROM m WHERE d IS NULL OR v IS NULL"""

GEOCODER_POSTCODE = """
SELECT DISTINCT ON (request_id) request_id, station_id, http_status,
       COALESCE(response.address.postcode, '0') AS postcode
FROM geocode_responses"""

_NEAREST = """
pairs AS (
  SELECT s.station_id, a.address_id, a.postcode,
         2 * 6371000.0 * asin(sqrt(least(1.0, greatest(0.0,
           pow(sin(radians(a.lat - s.station_lat) / 2), 2)
           + cos(radians(s.station_lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - s.station_lon) / 2), 2)))))
           AS dist
  FROM stations s, addresses a
  WHERE s.station_lat IS NOT NULL AND s.station_lon IS NOT NULL AND a.lat IS NOT NULL AND a.lon IS NOT NULL),
best AS (
  SELECT * FROM pairs WHERE dist <= 500.0
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY dist, address_id) = 1),
nearest AS (
  SELECT s.station_id, b.address_id, b.dist AS distance_m, COALESCE(b.postcode, '0') AS postcode
  FROM stations s LEFT JOIN best b USING (station_id))"""

REVERSE_GEOCODE_STATIONS = _with(_NEAREST) + "SELECT * FROM nearest"

STATION_COUNTS_NEAREST_ADDRESS = _with(_NEAREST) + """
SELECT CAST(postcode AS BIGINT) AS zip, CAST(count(*) AS BIGINT) AS train_count FROM nearest
WHERE regexp_matches(postcode, '^[0-9]{5}$') AND postcode <> '0' GROUP BY 1"""

CLASSIFY_POSTCODES = """
SELECT address_id, postcode,
       CASE WHEN postcode IS NULL OR postcode = '' OR postcode = '0' THEN 'missing'
            WHEN regexp_matches(postcode, '^[0-9]{5}$') THEN 'valid'
            WHEN regexp_matches(postcode, '^[0-9]{5}-[0-9]{4}$') THEN 'zip_plus_4'
            WHEN regexp_matches(postcode, '^[0-9]{5}:[0-9]{5}$') THEN 'multiple'
            ELSE 'other' END AS postcode_class,
       CASE WHEN regexp_matches(postcode, '^[0-9]{5}$') OR regexp_matches(postcode, '^[0-9]{5}-[0-9]{4}$')
            THEN CAST(substr(postcode, 1, 5) AS BIGINT) END AS zip
FROM addresses"""

STATION_GEOCODE_DISAGREEMENT = _with(_STATIONS, _NEAREST) + """
SELECT s.station_id, r.postcode AS reply_postcode, n.postcode AS nearest_postcode
FROM stations s JOIN rep r USING (station_id) JOIN nearest n USING (station_id)
WHERE regexp_matches(r.postcode, '^[0-9]{5}$') AND regexp_matches(n.postcode, '^[0-9]{5}$')
  AND r.postcode <> n.postcode"""

EXTRACT_STATIONS = """
SELECT station_id, station_name, borough_name, line, station_lat, station_lon FROM stations"""

TREE_COUNTS_LITERAL = """
WITH oc AS (
  SELECT CAST(cen_year AS INTEGER) AS year, zipcode AS zip, CAST(count(*) AS BIGINT) AS c FROM tree_census_old
  WHERE cen_year IS DISTINCT FROM 0 AND zipcode IS DISTINCT FROM 0 AND zipcode IS NOT NULL GROUP BY ALL),
rd AS (
  SELECT zipcode, CASE WHEN regexp_matches(created_at, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') AND NOT ends_with(created_at, '/0000')
                       THEN CAST(try_strptime(created_at, '%m/%d/%Y') AS DATE) END AS d
  FROM tree_census WHERE zipcode IS NOT NULL),
rc AS (SELECT CAST(year(d) AS INTEGER) AS year, zipcode AS zip, CAST(count(*) AS BIGINT) AS c FROM rd
       WHERE d IS NOT NULL GROUP BY ALL)
SELECT year, zip, c AS tree_count FROM oc
UNION ALL SELECT year, zip, c FROM oc, range(8) WHERE year = 2006
UNION ALL SELECT year, zip, c FROM rc
UNION ALL SELECT CASE WHEN year = 2015 THEN CAST(t AS INTEGER) ELSE year END, zip, c FROM rc, range(2016, 2019) r(t)"""

INDICATOR_FIRST_POSITION = _with(_STAGED) + """
SELECT CAST(min(rn) AS BIGINT) AS id, name AS air_quality_name FROM (
  SELECT name, row_number() OVER (ORDER BY year, name, geo_place_name) - 1 AS rn FROM staged)
GROUP BY name"""

UPSERT_STATION_GEOCODES = _with(_STATIONS) + """
SELECT s.station_id, r.requested_at, r.postcode FROM stations s LEFT JOIN rep r USING (station_id)"""

INGEST_AIR_QUALITY = _with(_MEASUREMENTS) + """
SELECT unique_id, indicator_id, name, geo_type_name, geo_place_name, d AS start_date,
       CAST(year(d) AS INTEGER) AS year, v AS data_value, published_at
FROM m WHERE d IS NOT NULL"""

INGEST_TREE_CENSUS = _with(_TREES) + """
SELECT tree_id, d AS created_date, CAST(year(d) AS INTEGER) AS year, zipcode, status, health, borough
FROM recent WHERE d IS NOT NULL"""

INGEST_TREE_CENSUS_OLD = _with(_TREES) + "SELECT objectid, cen_year, zipcode, status FROM old"

PUBLISH_STAR = _with(_WAREHOUSE) + """
SELECT 'location_dim' AS table_name, CAST((SELECT count(*) FROM loc) AS BIGINT) AS row_count, 4 AS column_count
UNION ALL SELECT 'air_quality_dim', CAST((SELECT count(*) FROM ind) AS BIGINT), 2
UNION ALL SELECT 'date_dim', CAST(9 AS BIGINT), 2
UNION ALL SELECT 'air_quality_fact', CAST((SELECT count(*) FROM fact) AS BIGINT), 8"""

REBUILD_WAREHOUSE = _with(_WAREHOUSE) + """
SELECT CAST(row_number() OVER (ORDER BY location_id, year, air_quality_id) - 1 AS BIGINT) AS id, *
FROM fact"""

STREAM_PUBLICATION_WINDOWS = _with(_MEASUREMENTS) + """
SELECT date_trunc('month', published_at) AS window_start, name, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(CAST(v AS DECIMAL(38, 9))) AS DOUBLE) AS value_sum
FROM m GROUP BY ALL"""

STREAM_GEOCODE_LATEST = _with(_STATIONS) + "SELECT station_id, request_id, requested_at, postcode FROM rep"

STREAM_TREE_COUNTS = _with(_TREES) + """
SELECT zipcode AS zip, CAST(year(d) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS tree_count
FROM recent WHERE zipcode IS NOT NULL AND d IS NOT NULL GROUP BY ALL"""

# Query name -> reference SQL, for every query whose result can be stated exactly.
BY_QUERY: dict[str, str] = {
    "stage_air_quality": STAGE_AIR_QUALITY,
    "stage_tree_counts": STAGE_TREE_COUNTS,
    "stage_population": STAGE_POPULATION,
    "stage_station_counts": STAGE_STATION_COUNTS,
    "unpivot_population": UNPIVOT_POPULATION,
    "location_dim": LOCATION_DIM,
    "indicator_dim": INDICATOR_DIM,
    "build_fact": BUILD_FACT,
    "fact_keep_unmatched": FACT_KEEP_UNMATCHED,
    "validate_fact": VALIDATE_FACT,
    "neighborhood_year_profile": NEIGHBORHOOD_YEAR_PROFILE,
    "kpi_pollution_yoy": KPI_POLLUTION_YOY,
    "kpi_trees_by_borough": KPI_TREES_BY_BOROUGH,
    "kpi_population_by_borough": KPI_POPULATION_BY_BOROUGH,
    "kpi_stations_by_borough": KPI_STATIONS_BY_BOROUGH,
    "kpi_traffic_by_borough": KPI_TRAFFIC_BY_BOROUGH,
    "kpi_healthy_trees_by_zip": KPI_HEALTHY_TREES_BY_ZIP,
    "kpi_population_by_zip": KPI_POPULATION_BY_ZIP,
    "kpi_factor_association": KPI_FACTOR_ASSOCIATION,
    "worst_neighborhoods": WORST_NEIGHBORHOODS,
    "pollution_rank_in_borough": POLLUTION_RANK_IN_BOROUGH,
    "trees_per_capita_by_zip": TREES_PER_CAPITA_BY_ZIP,
    "stations_per_capita_by_borough": STATIONS_PER_CAPITA_BY_BOROUGH,
    "population_growth_by_zip": POPULATION_GROWTH_BY_ZIP,
    "tree_census_change_by_zip": TREE_CENSUS_CHANGE_BY_ZIP,
    "tree_health_share_by_borough": TREE_HEALTH_SHARE_BY_BOROUGH,
    "neighborhood_pollution_change": NEIGHBORHOOD_POLLUTION_CHANGE,
    "pollution_by_zip": POLLUTION_BY_ZIP,
    "pollution_trend": POLLUTION_TREND,
    "measurement_repeats": MEASUREMENT_REPEATS,
    "late_measurements": LATE_MEASUREMENTS,
    "measurement_coverage": MEASUREMENT_COVERAGE,
    "unmatched_place_names": UNMATCHED_PLACE_NAMES,
    "place_name_variants": PLACE_NAME_VARIANTS,
    "zips_without_population": ZIPS_WITHOUT_POPULATION,
    "indicators_without_locations": INDICATORS_WITHOUT_LOCATIONS,
    "quarantine_measurements": QUARANTINE_MEASUREMENTS,
    "geocoder_postcode": GEOCODER_POSTCODE,
    "reverse_geocode_stations": REVERSE_GEOCODE_STATIONS,
    "station_counts_nearest_address": STATION_COUNTS_NEAREST_ADDRESS,
    "classify_postcodes": CLASSIFY_POSTCODES,
    "station_geocode_disagreement": STATION_GEOCODE_DISAGREEMENT,
    "extract_stations": EXTRACT_STATIONS,
    "tree_counts_literal": TREE_COUNTS_LITERAL,
    "indicator_first_position": INDICATOR_FIRST_POSITION,
    "upsert_station_geocodes": UPSERT_STATION_GEOCODES,
    "merge_measurement_batch": STAGE_AIR_QUALITY,
    "ingest_air_quality": INGEST_AIR_QUALITY,
    "ingest_tree_census": INGEST_TREE_CENSUS,
    "ingest_tree_census_old": INGEST_TREE_CENSUS_OLD,
    "publish_star": PUBLISH_STAR,
    "rebuild_warehouse": REBUILD_WAREHOUSE,
    "refresh_fact_years": REBUILD_WAREHOUSE,
    "stream_measurement_totals": STAGE_AIR_QUALITY,
    "stream_publication_windows": STREAM_PUBLICATION_WINDOWS,
    "stream_geocode_latest": STREAM_GEOCODE_LATEST,
    "stream_tree_counts": STREAM_TREE_COUNTS,
}

INDICATOR_UNITS = """
WITH m AS (
  SELECT DISTINCT ON (unique_id) name, measure, measure_info,
         CASE WHEN regexp_matches(start_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND NOT ends_with(start_date, '/0000')
              THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END AS d
  FROM air_quality),
u AS (
  SELECT name, measure, measure_info, CAST(count(*) AS BIGINT) AS rows,
         CAST(min(year(d)) AS INTEGER) AS first_year, CAST(max(year(d)) AS INTEGER) AS last_year
  FROM m GROUP BY ALL)
SELECT u.*, count(*) OVER (PARTITION BY name) > 1 AS mixed FROM u"""

SEASONAL_LEVELS = _with(_MEASUREMENTS, _LOCATION) + """,
s AS (
  SELECT m.*, r.time_period FROM m JOIN (SELECT DISTINCT ON (unique_id) unique_id, time_period FROM air_quality) r
  USING (unique_id))
SELECT geo_place_name AS neighborhood, name, regexp_extract(time_period, '^(.*?)\\s*[0-9]{4}', 1) AS season,
       CAST(year(d) AS INTEGER) AS year, CAST(COALESCE(SUM(CAST(v AS DECIMAL(38, 9))), 0) AS DOUBLE) AS level,
       CAST(count(*) AS BIGINT) AS measurements
FROM s
WHERE d IS NOT NULL AND geo_type_name IS DISTINCT FROM 'Borough'
  AND geo_place_name IN (SELECT neighborhood FROM loc WHERE neighborhood IS NOT NULL)
GROUP BY ALL"""

BY_QUERY["indicator_units"] = INDICATOR_UNITS
BY_QUERY["seasonal_levels"] = SEASONAL_LEVELS

STATION_LINES_BY_BOROUGH = _with(_LOCATION, _STATIONS) + """
SELECT l.borough, t.line, CAST(count(DISTINCT r.station_id) AS BIGINT) AS stations
FROM rep r
JOIN loc l ON l.zip = CAST(r.postcode AS BIGINT)
JOIN (SELECT station_id, unnest(string_split(line, '-')) AS line FROM stations) t USING (station_id)
WHERE regexp_matches(r.postcode, '^[0-9]{5}$') AND t.line <> ''
GROUP BY ALL"""

BY_QUERY["station_lines_by_borough"] = STATION_LINES_BY_BOROUGH

TRAFFIC_EMISSIONS_ASSOCIATION = _with(_STAGED, _LOCATION, _LEVELS) + """,
pairs AS (
  SELECT t.name AS traffic_name, t.level AS x, e.level AS y
  FROM levels t JOIN levels e ON t.neighborhood = e.neighborhood AND t.year = e.year
  WHERE t.name IN ('Traffic density index', 'Vehicle miles traveled (cars)', 'Vehicle miles traveled (trucks)')
    AND e.name = 'Greenhouse gas emissions (CO2e)')
SELECT traffic_name, 'Greenhouse gas emissions (CO2e)' AS emissions_name, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM pairs GROUP BY traffic_name"""

BY_QUERY["traffic_emissions_association"] = TRAFFIC_EMISSIONS_ASSOCIATION


def _count_of(name: str, sql: str, columns: int) -> str:
    return f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, {columns} AS column_count FROM ({sql})"


PUBLISH_KPIS = "\nUNION ALL\n".join([
    _count_of("kpi_pollution_yoy", KPI_POLLUTION_YOY, 5),
    _count_of("kpi_trees_by_borough", KPI_TREES_BY_BOROUGH, 3),
    _count_of("kpi_population_by_borough", KPI_POPULATION_BY_BOROUGH, 3),
    _count_of("kpi_stations_by_borough", KPI_STATIONS_BY_BOROUGH, 2),
    _count_of("kpi_traffic_by_borough", KPI_TRAFFIC_BY_BOROUGH, 4),
    _count_of("kpi_healthy_trees_by_zip", KPI_HEALTHY_TREES_BY_ZIP, 2),
    _count_of("kpi_population_by_zip", KPI_POPULATION_BY_ZIP, 4),
    _count_of("kpi_factor_association", KPI_FACTOR_ASSOCIATION, 4),
])

BY_QUERY["publish_kpis"] = PUBLISH_KPIS

CONFORM_PLACE_NAMES = _with(_MEASUREMENTS, _LOCATION) + """,
taken AS (
  SELECT unique_id, geo_join_id, geo_place_name,
         geo_place_name IN (SELECT neighborhood FROM loc WHERE neighborhood IS NOT NULL) AS known
  FROM m_raw WHERE geo_type_name IS NULL OR geo_type_name = 'Neighborhood'),
codes AS (
  SELECT geo_join_id, geo_place_name AS stands_for FROM taken WHERE known
  GROUP BY geo_join_id, geo_place_name
  QUALIFY row_number() OVER (PARTITION BY geo_join_id ORDER BY count(*) DESC, geo_place_name) = 1)
SELECT unique_id, geo_join_id, geo_place_name, CASE WHEN known THEN geo_place_name ELSE stands_for END AS neighborhood,
       CASE WHEN known THEN 'name' WHEN stands_for IS NOT NULL THEN 'code' ELSE 'none' END AS matched_by
FROM taken LEFT JOIN codes USING (geo_join_id)"""

FACT_BY_UNIT_AND_PERIOD = _with(_WAREHOUSE) + """,
split AS (
  SELECT CAST(year(d) AS INTEGER) AS year, m.name, m.geo_place_name, measure, measure_info, time_period, avg(v) AS level
  FROM m JOIN m_raw USING (unique_id)
  WHERE d IS NOT NULL AND m.geo_type_name IS DISTINCT FROM 'Borough' GROUP BY ALL HAVING count(v) > 0)
SELECT l.location_id, s.year, i.air_quality_id, s.measure, s.measure_info, s.time_period, s.level AS pollution_level,
       t.tree_count, c.train_count, CAST(p.population AS BIGINT) AS population_count
FROM split s
JOIN loc l ON s.geo_place_name = l.neighborhood
JOIN ind i ON i.air_quality_name = s.name
JOIN tc t ON t.zip = l.zip AND t.year = s.year
JOIN sc c ON c.zip = l.zip
JOIN pop p ON p.zip = l.zip AND p.year = s.year AND p.population IS NOT NULL"""

LEVEL_REVISIONS = _with(_MEASUREMENTS) + """,
used AS (
  SELECT CAST(year(d) AS INTEGER) AS year, name, geo_place_name, CAST(year(published_at) AS INTEGER) AS published_year, v
  FROM m WHERE d IS NOT NULL AND geo_type_name IS DISTINCT FROM 'Borough'),
marks AS (SELECT DISTINCT year, name, geo_place_name, published_year FROM used)
SELECT k.year, k.name, k.geo_place_name, k.published_year,
       COALESCE(sum(u.v) FILTER (WHERE u.published_year = k.published_year), 0) AS added_value,
       COALESCE(sum(u.v), 0) AS data_value, CAST(count(*) AS BIGINT) AS measurements
FROM marks k JOIN used u ON u.year = k.year AND u.name = k.name AND u.geo_place_name = k.geo_place_name
  AND u.published_year <= k.published_year
GROUP BY ALL"""

LOAD_RECONCILIATION = _with(_WAREHOUSE) + """,
told AS (
  SELECT name, v, CASE
    WHEN d IS NULL THEN 'bad_date'
    WHEN geo_type_name = 'Borough' THEN 'borough_level'
    WHEN NOT EXISTS (SELECT 1 FROM loc WHERE loc.neighborhood = m.geo_place_name)
      THEN CASE WHEN COALESCE(geo_type_name, 'Neighborhood') = 'Neighborhood' THEN 'unknown_place' ELSE 'other_area' END
    WHEN year(d) NOT BETWEEN 2010 AND 2018 THEN 'outside_years'
    WHEN (m.name, m.geo_place_name, year(d)) NOT IN (
      SELECT (i.air_quality_name, l.neighborhood, f.year)
      FROM fact f JOIN loc l USING (location_id) JOIN ind i USING (air_quality_id)) THEN 'missing_counts'
    ELSE 'loaded' END AS outcome
  FROM m)
SELECT name, outcome, CAST(count(*) AS BIGINT) AS measurements, sum(v) AS value_sum FROM told GROUP BY ALL"""

NEIGHBORHOOD_BURDEN = _with(_STAGED, _LOCATION, _LEVELS) + """,
rounded AS (SELECT neighborhood, name, year, round(level, 6) AS level FROM levels),
standings AS (
  SELECT a.neighborhood, a.name, a.year,
         avg(CASE WHEN b.level < a.level THEN 1.0 WHEN b.level = a.level THEN 0.5 ELSE 0.0 END) AS standing
  FROM rounded a JOIN rounded b ON a.name = b.name AND a.year = b.year AND a.neighborhood <> b.neighborhood GROUP BY ALL)
SELECT neighborhood, year, avg(standing) AS burden, CAST(count(*) AS BIGINT) AS indicators FROM standings GROUP BY ALL"""

POPULATION_EXPOSURE_BY_BOROUGH = _with(_STAGED, _LOCATION, _POPULATION) + """
SELECT l.borough, s.year, s.name, sum(s.data_value * p.population) / sum(p.population) AS exposure,
       CAST(sum(p.population) AS BIGINT) AS population, CAST(count(*) AS BIGINT) AS zips
FROM staged s JOIN loc l ON s.geo_place_name = l.neighborhood
JOIN pop p ON p.zip = l.zip AND p.year = s.year AND p.population > 0 GROUP BY ALL"""

BY_QUERY |= {
    "conform_place_names": CONFORM_PLACE_NAMES,
    "fact_by_unit_and_period": FACT_BY_UNIT_AND_PERIOD,
    "level_revisions": LEVEL_REVISIONS,
    "load_reconciliation": LOAD_RECONCILIATION,
    "neighborhood_burden": NEIGHBORHOOD_BURDEN,
    "population_exposure_by_borough": POPULATION_EXPOSURE_BY_BOROUGH,
}

_POSTCODE_RANGES = """
replies AS (
  SELECT DISTINCT ON (station_id, requested_at) station_id, requested_at, response.address.postcode AS postcode
  FROM geocode_responses WHERE http_status = 200 AND response IS NOT NULL
  ORDER BY station_id, requested_at, request_id DESC),
changes AS (
  SELECT *, row_number() OVER s = 1 OR postcode IS DISTINCT FROM lag(postcode) OVER s AS changed
  FROM replies WINDOW s AS (PARTITION BY station_id ORDER BY requested_at)),
numbered AS (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY station_id ORDER BY requested_at) AS run FROM changes),
runs AS (
  SELECT station_id, min(requested_at) AS valid_from, any_value(postcode) AS postcode, count(*) AS replies
  FROM numbered GROUP BY station_id, run),
ranges AS (
  SELECT station_id, valid_from, lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from) AS valid_to, postcode, replies
  FROM runs)"""

STATION_POSTCODE_HISTORY = _with(_POSTCODE_RANGES) + "SELECT * FROM ranges"

POSTCODE_AT_REQUEST = _with(_POSTCODE_RANGES) + """
SELECT q.request_id, q.station_id, q.requested_at, q.http_status, r.postcode, r.valid_from AS known_since
FROM (SELECT DISTINCT ON (request_id) * FROM geocode_responses) q LEFT JOIN ranges r
  ON r.station_id = q.station_id AND r.valid_from <= q.requested_at AND (r.valid_to > q.requested_at OR r.valid_to IS NULL)"""

GEOCODER_OUTAGES = """WITH faults AS (
  SELECT DISTINCT request_id, station_id, requested_at FROM geocode_responses WHERE http_status NOT IN (200, 404)),
begun AS (
  SELECT *, COALESCE(requested_at > lag(requested_at) OVER (ORDER BY requested_at, request_id) + INTERVAL 1 HOUR, true) AS begins
  FROM faults),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (ORDER BY requested_at, request_id) AS outage FROM begun)
SELECT min(requested_at) AS first_fault, max(requested_at) AS last_fault, count(*) AS faults, count(DISTINCT station_id) AS stations
FROM numbered GROUP BY outage"""

CALENDAR_YEAR_LEVELS = _with(_MEASUREMENTS) + """,
rows AS (
  SELECT m.name, m.geo_place_name, m.v, year(m.d) AS year, CAST(NULLIF(regexp_extract(r.time_period, '^Winter (\\d{4})-(\\d{2})$', 1), '') AS INT) AS winter,
         regexp_extract(r.time_period, '^Winter (\\d{4})-(\\d{2})$', 2) AS ending
  FROM m JOIN m_raw r USING (unique_id) WHERE m.d IS NOT NULL AND m.geo_type_name IS DISTINCT FROM 'Borough'),
told AS (SELECT *, winter IS NOT NULL AND ending = lpad(CAST((winter + 1) % 100 AS VARCHAR), 2, '0') AS splits,
                date_diff('day', make_date(winter + 1, 1, 1), make_date(winter + 1, 3, 1)) AS days FROM rows),
parts AS (
  SELECT name, geo_place_name, year, v FROM told WHERE NOT splits
  UNION ALL SELECT name, geo_place_name, winter, v * 31 / (31 + days) FROM told WHERE splits
  UNION ALL SELECT name, geo_place_name, winter + 1, v * days / (31 + days) FROM told WHERE splits)
SELECT CAST(year AS INT) AS year, name, geo_place_name, COALESCE(sum(v), 0) AS data_value FROM parts GROUP BY ALL"""

AREA_TOTALS = _with(_LOCATION, _TREES, _POPULATION, _STATIONS) + """,
zips AS (
  SELECT CAST(y AS INT) AS year, borough, neighborhood, loc.zip, COALESCE(tree_count, 0) AS trees, COALESCE(train_count, 0) AS trains, population
  FROM loc CROSS JOIN range(2010, 2019) t(y) LEFT JOIN tc ON tc.zip = loc.zip AND tc.year = y
  LEFT JOIN sc ON sc.zip = loc.zip LEFT JOIN pop ON pop.zip = loc.zip AND pop.year = y),
areas AS (
  SELECT year, 'zip' AS level, borough, neighborhood, zip, trees, trains, population FROM zips
  UNION ALL SELECT year, 'neighborhood', borough, neighborhood, NULL, trees, trains, population FROM zips
  UNION ALL SELECT year, 'borough', borough, NULL, NULL, trees, trains, population FROM zips
  UNION ALL SELECT year, 'city', NULL, NULL, NULL, trees, trains, population FROM zips)
SELECT year, level, borough, neighborhood, zip, count(*) AS zips, CAST(sum(trees) AS BIGINT) AS tree_count,
       CAST(sum(trains) AS BIGINT) AS train_count, CAST(sum(population) AS BIGINT) AS population FROM areas GROUP BY ALL"""

BY_QUERY |= {
    "area_totals": AREA_TOTALS,
    "calendar_year_levels": CALENDAR_YEAR_LEVELS,
    "geocoder_outages": GEOCODER_OUTAGES,
    "postcode_at_request": POSTCODE_AT_REQUEST,
    "station_postcode_history": STATION_POSTCODE_HISTORY,
}

COUNT_RECONCILIATION = _with(_LOCATION, _TREES, _STATIONS) + """,
used AS (
  SELECT zip, year FROM base b WHERE year BETWEEN 2010 AND 2018 AND NOT EXISTS (SELECT 1 FROM carried c WHERE c.zip = b.zip AND c.year = b.year)
  UNION SELECT zip, year FROM base WHERE year IN (2006, 2015)),
records AS (
  SELECT 'tree_census' AS source, zipcode AS zip, year(d) AS year FROM recent
  UNION ALL SELECT 'tree_census_old', zipcode, cen_year FROM tree_census_old
  UNION ALL SELECT 'stations', TRY_CAST(CASE WHEN regexp_matches(postcode, '^[0-9]{5}$') THEN postcode END AS BIGINT), NULL
  FROM stations LEFT JOIN rep USING (station_id))
SELECT source, CASE WHEN zip IS NULL OR (zip = 0 AND source <> 'stations') THEN 'no_zip'
                    WHEN zip NOT IN (SELECT zip FROM loc) THEN 'unknown_zip'
                    WHEN source <> 'stations' AND NOT EXISTS (SELECT 1 FROM used u WHERE u.zip = r.zip AND u.year = r.year) THEN 'unused_year'
                    ELSE 'counted' END AS outcome, count(*) AS records
FROM records r GROUP BY ALL"""

LEVEL_FORECAST = _with(_STAGED, _LOCATION, _LEVELS) + """,
lv AS (SELECT * FROM levels WHERE year BETWEEN 2010 AND 2018),
targets AS (SELECT neighborhood, name, year AS t, level AS actual FROM lv UNION ALL SELECT DISTINCT neighborhood, name, 2019, NULL FROM lv),
slopes AS (
  SELECT neighborhood, name, t, actual, median((b.level - a.level) / (b.year - a.year)) AS slope
  FROM targets JOIN lv a USING (neighborhood, name) JOIN lv b USING (neighborhood, name)
  WHERE a.year < b.year AND b.year < t GROUP BY ALL HAVING count(*) >= 3),
told AS (
  SELECT neighborhood, name, t, actual, slope, median(level + slope * (t - year)) AS forecast, arg_max(level, year) AS latest
  FROM slopes JOIN lv USING (neighborhood, name) WHERE year < t GROUP BY ALL)
SELECT neighborhood, name, max(slope) FILTER (t = 2019) AS slope, max(forecast) FILTER (t = 2019) AS forecast, count(actual) AS tests,
       avg(abs(forecast - actual)) AS mean_error, avg(abs(latest - actual)) AS naive_error
FROM told GROUP BY ALL"""

SUSPECT_MEASUREMENTS = """
WITH v AS (SELECT DISTINCT ON (unique_id) * FROM air_quality WHERE data_value IS NOT NULL AND NOT isnan(data_value)),
t AS (SELECT *, median(data_value) OVER place AS typical, count(*) OVER place AS measurements FROM v
      WINDOW place AS (PARTITION BY name, measure, measure_info, geo_place_name)),
s AS (SELECT *, median(abs(data_value - typical)) OVER (PARTITION BY name, measure, measure_info, geo_place_name) AS spread FROM t)
SELECT unique_id, name, geo_place_name, start_date, data_value, typical, spread, measurements
FROM s WHERE measurements >= 10 AND round(abs(data_value - typical), 6) > round(5 * spread, 6)"""

TREE_SITE_TURNOVER = r"""
WITH trees AS (
  SELECT 'old' AS census, zipcode AS zip, address FROM tree_census_old WHERE cen_year IS DISTINCT FROM 0 AND zipcode <> 0
  UNION ALL SELECT 'recent', zipcode, address FROM tree_census WHERE zipcode IS NOT NULL),
s AS (SELECT DISTINCT census, zip, lower(trim(regexp_replace(address, '\s+', ' ', 'g'))) AS address FROM trees),
framed AS (SELECT *, regexp_replace(address, '(\p{L})\p{L}+', '\1', 'g') AS frame, regexp_extract_all(address, '\p{L}+') AS words FROM s),
pairs AS (
  SELECT a.zip, a.address AS old, b.address AS recent
  FROM framed a JOIN framed b ON a.census = 'old' AND b.census = 'recent' AND a.zip = b.zip AND a.frame = b.frame
  WHERE COALESCE(list_sum([levenshtein(w[1], w[2]) FOR w IN list_zip(a.words, b.words)]), 0) <= 2),
matched AS (SELECT 'old' AS census, zip, old AS address, true AS found FROM pairs UNION SELECT 'recent', zip, recent, true FROM pairs)
SELECT zip, count(*) FILTER (census = 'old') AS old_sites, count(*) FILTER (census = 'old' AND found IS NULL) AS lost_sites,
       count(*) FILTER (census = 'recent') AS recent_sites, count(*) FILTER (census = 'recent' AND found IS NULL) AS new_sites
FROM s LEFT JOIN matched USING (census, zip, address) GROUP BY ALL"""

STREAM_POSTCODE_CHANGES = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, station_id, requested_at, response.address.postcode AS postcode
           FROM geocode_responses WHERE http_status = 200 AND response IS NOT NULL),
p AS (SELECT *, lag(postcode) OVER s AS before, row_number() OVER s AS n FROM r WINDOW s AS (PARTITION BY station_id ORDER BY requested_at, request_id))
SELECT request_id, station_id, requested_at AS changed_at, before AS old_postcode, postcode AS new_postcode
FROM p WHERE n > 1 AND postcode IS DISTINCT FROM before"""

BY_QUERY |= {
    "stream_postcode_changes": STREAM_POSTCODE_CHANGES,
    "count_reconciliation": COUNT_RECONCILIATION,
    "level_forecast": LEVEL_FORECAST,
    "suspect_measurements": SUSPECT_MEASUREMENTS,
    "tree_site_turnover": TREE_SITE_TURNOVER,
}
