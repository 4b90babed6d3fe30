"""Reference SQL for the jobs whose result is fully determined by the tables.

Each constant states, in plain SQL over the raw tables ``raster_pixels``,
``raster_tiles`` and ``census_units``, what the job of the same name returns.
The statements are written for DuckDB; tests run them and compare the rows
with the Spark jobs. They describe results and share no code with the jobs.
Rounding is written on the decimal text of each double, which is how the
stored coordinates are defined.
"""


def _round_text(expr: str, places: int) -> str:
    """Round half away from zero on the shortest decimal text of a double."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DOUBLE)"


_POPULATED = ("value IS NOT NULL AND NOT isnan(value) AND value > CAST(0.1 AS FLOAT)")
_LON = ("t.transform.a * (p.px_col + 0.5::DOUBLE) + t.transform.b * (p.px_row + 0.5::DOUBLE)"
        " + t.transform.c")
_LAT = ("t.transform.d * (p.px_col + 0.5::DOUBLE) + t.transform.e * (p.px_row + 0.5::DOUBLE)"
        " + t.transform.f")
_IN_BOX = "lat BETWEEN 23 AND 37 AND lon BETWEEN 60 AND 77"
_GROWTH_2030 = "power(1.024, 10)"

POPULATED_PIXELS_SQL = f"SELECT tile_id, px_row, px_col, value FROM raster_pixels WHERE {_POPULATED}"

PIXEL_COORDINATES_SQL = f"""
SELECT p.tile_id, p.px_row, p.px_col, {_LON} AS lon, {_LAT} AS lat, p.value
FROM raster_pixels p JOIN raster_tiles t ON p.tile_id = t.tile_id"""

BBOX_CLIP_CELLS_SQL = f"""
SELECT * FROM (
  SELECT p.tile_id, p.px_row, p.px_col, {_LON} AS lon, {_LAT} AS lat,
         CAST(p.value AS DOUBLE) AS population
  FROM raster_pixels p JOIN raster_tiles t ON p.tile_id = t.tile_id
  WHERE p.value IS NOT NULL AND NOT isnan(p.value) AND p.value > CAST(0.1 AS FLOAT)
) WHERE {_IN_BOX}"""

COMPLETE_CELLS_SQL = f"""
SELECT * FROM (
  SELECT p.tile_id, p.px_row, p.px_col, {_LON} AS lon, {_LAT} AS lat, p.value
  FROM raster_pixels p LEFT JOIN raster_tiles t ON p.tile_id = t.tile_id
) WHERE tile_id IS NOT NULL AND px_row IS NOT NULL AND px_col IS NOT NULL
  AND lon IS NOT NULL AND lat IS NOT NULL AND value IS NOT NULL
  AND NOT isnan(value) AND NOT isnan(lon) AND NOT isnan(lat)"""

STANDARDIZED_CELLS_SQL = f"""
SELECT tile_id, px_row, px_col, {_round_text('lon', 5)} AS lon, {_round_text('lat', 5)} AS lat,
       population, 2020 AS year
FROM ({BBOX_CLIP_CELLS_SQL})"""

CLEAN_CELLS_SQL = f"""
SELECT tile_id, px_row, px_col, {_round_text('lon', 5)} AS lon, {_round_text('lat', 5)} AS lat,
       population, 2020 AS year
FROM (
  SELECT p.tile_id, p.px_row, p.px_col, {_LON} AS lon, {_LAT} AS lat,
         CAST(p.value AS DOUBLE) AS population
  FROM (SELECT DISTINCT tile_id, px_row, px_col, value FROM raster_pixels WHERE {_POPULATED}) p
  JOIN raster_tiles t ON p.tile_id = t.tile_id
) WHERE {_IN_BOX}"""

FEATURE_CELLS_SQL = f"""
SELECT *,
  CAST({_round_text('lat', 2)} AS VARCHAR) || '_' || CAST({_round_text('lon', 2)} AS VARCHAR)
    AS grid_id,
  CASE WHEN population > 50 THEN 1 ELSE 0 END AS is_urban,
  ln(1 + population) AS density_score
FROM ({CLEAN_CELLS_SQL})"""

GRID_ID_CELLS_SQL = f"SELECT tile_id, px_row, px_col, grid_id FROM ({FEATURE_CELLS_SQL})"
URBAN_LABELS_SQL = f"SELECT tile_id, px_row, px_col, population, is_urban FROM ({FEATURE_CELLS_SQL})"
DENSITY_SCORES_SQL = f"SELECT tile_id, px_row, px_col, density_score FROM ({FEATURE_CELLS_SQL})"

COMPOUND_GROWTH_SQL = f"""
SELECT tile_id, px_row, px_col, lat, lon, population, is_urban,
       population * {_GROWTH_2030} AS future_population,
       ln(1 + population * {_GROWTH_2030}) AS density_score
FROM ({FEATURE_CELLS_SQL})"""

FLAT_GROWTH_SQL = f"""
SELECT tile_id, px_row, px_col, lat, lon, population, is_urban,
       population * 1.5 AS future_population, ln(1 + population * 1.5) AS density_score
FROM ({FEATURE_CELLS_SQL})"""

GRID_BLOCK_POPULATION_SQL = f"""
SELECT grid_id, count(*) AS cells, sum(population) AS population,
       count(*) FILTER (WHERE is_urban = 1) AS urban_cells
FROM ({FEATURE_CELLS_SQL}) GROUP BY grid_id"""

URBAN_CLASS_SHARES_SQL = f"""
SELECT count(*) AS total_cells,
       count(*) FILTER (WHERE is_urban = 1) AS urban_cells,
       count(*) FILTER (WHERE is_urban = 0) AS rural_cells,
       100.0 * count(*) FILTER (WHERE is_urban = 1) / nullif(count(*), 0) AS urban_pct,
       100.0 * count(*) FILTER (WHERE is_urban = 0) / nullif(count(*), 0) AS rural_pct
FROM ({FEATURE_CELLS_SQL})"""

TILE_QUALITY_SQL = f"""
WITH px AS (
  SELECT p.tile_id, p.px_row, p.px_col, p.value, t.nodata, t.transform IS NOT NULL AS has_t,
         {_LON} AS lon, {_LAT} AS lat
  FROM raster_pixels p LEFT JOIN raster_tiles t ON p.tile_id = t.tile_id),
per_pixel AS (
  SELECT tile_id, px_row, px_col, count(*) AS n,
         count(*) FILTER (WHERE value IS NULL) AS nulls,
         count(*) FILTER (WHERE isnan(value)) AS nans,
         count(*) FILTER (WHERE nodata IS NOT NULL AND value = CAST(nodata AS FLOAT)) AS nodata_n,
         max(CASE WHEN {_POPULATED} THEN 1 ELSE 0 END) AS populated,
         max(CASE WHEN {_POPULATED} AND NOT ({_IN_BOX}) THEN 1 ELSE 0 END) AS outside
  FROM px GROUP BY tile_id, px_row, px_col),
per_tile AS (
  SELECT tile_id, sum(n) AS pixel_rows, count(*) AS distinct_pixels, sum(nulls) AS null_values,
         sum(nans) AS nan_values, sum(nodata_n) AS nodata_values,
         sum(populated) AS populated_pixels, sum(outside) AS outside_pixels
  FROM per_pixel GROUP BY tile_id)
SELECT coalesce(p.tile_id, t.tile_id) AS tile_id,
       coalesce(p.pixel_rows, 0)::BIGINT AS pixel_rows,
       coalesce(p.distinct_pixels, 0)::BIGINT AS distinct_pixels,
       (t.width::BIGINT * t.height)::BIGINT AS expected_pixels,
       coalesce(p.null_values, 0)::BIGINT AS null_values,
       coalesce(p.nan_values, 0)::BIGINT AS nan_values,
       coalesce(p.nodata_values, 0)::BIGINT AS nodata_values,
       coalesce(p.populated_pixels, 0)::BIGINT AS populated_pixels,
       CASE WHEN t.tile_id IS NULL THEN NULL ELSE coalesce(p.outside_pixels, 0) END::BIGINT
         AS outside_pixels
FROM per_tile p FULL OUTER JOIN raster_tiles t ON p.tile_id = t.tile_id"""

RASTER_FILE_DISCOVERY_SQL = """
SELECT tile_id, file_path FROM raster_tiles
WHERE regexp_full_match(regexp_extract(file_path, '[^/]*$'), '.*\\.tif')"""

# ------------------------------------------------------------------ census

_BLANKS = "' ' || chr(9) || chr(10) || chr(13)"
_PARSED_TOTAL = (
    "CASE WHEN regexp_full_match(replace(total_pop, ',', ''), '[ \\t\\r\\n]*[+-]?[0-9]+[ \\t\\r\\n]*')"
    f" THEN TRY_CAST(trim(replace(total_pop, ',', ''), {_BLANKS}) AS BIGINT) END")

CENSUS_HEADER_TRIM_SQL = "SELECT * FROM census_units"

CENSUS_COUNTS_PARSED_SQL = f"""
SELECT admin3_name_en, admin3_pcode, admin2_name_en, admin2_pcode, admin1_name_en, admin1_pcode,
       admin0_name_en, admin0_pcode, {_PARSED_TOTAL} AS total_pop
FROM census_units"""

CENSUS_SEX_SPLIT_SQL = f"""
SELECT admin3_pcode, total_pop, total_pop * 0.51::DOUBLE AS Total_male_population,
       total_pop * 0.49::DOUBLE AS Total_female_population
FROM ({CENSUS_COUNTS_PARSED_SQL})"""

CENSUS_TOTALS_SQL = f"""
SELECT sum(total_pop)::BIGINT AS total_pop, sum(Total_male_population) AS male_pop,
       sum(Total_female_population) AS female_pop
FROM ({CENSUS_SEX_SPLIT_SQL})"""

CENSUS_ADMIN_ROLLUP_SQL = f"""
WITH parsed AS ({CENSUS_COUNTS_PARSED_SQL}),
long AS (
  SELECT 'district' AS level, admin2_pcode AS code, total_pop FROM parsed
  UNION ALL SELECT 'province', admin1_pcode, total_pop FROM parsed
  UNION ALL SELECT 'country', admin0_pcode, total_pop FROM parsed)
SELECT level, code, count(*) AS units, sum(total_pop)::BIGINT AS population,
       floor(sum(total_pop)::DOUBLE * power(1.024, 5))::BIGINT AS projected_2022
FROM long WHERE code IS NOT NULL GROUP BY level, code"""

CENSUS_PROJECTION_REPORT_SQL = f"""
WITH t AS ({CENSUS_TOTALS_SQL})
SELECT 'total' AS metric, total_pop AS actual_2017,
       floor(total_pop::DOUBLE * power(1.024, 5))::BIGINT AS projected_2022 FROM t
UNION ALL SELECT 'male', floor(male_pop)::BIGINT, floor(male_pop * power(1.024, 5))::BIGINT FROM t
UNION ALL SELECT 'female', floor(female_pop)::BIGINT, floor(female_pop * power(1.024, 5))::BIGINT
FROM t"""

CENSUS_VALIDATION_SQL = f"""
SELECT *, CASE
    WHEN admin3_name_en IS NULL AND admin3_pcode IS NULL AND admin2_name_en IS NULL
     AND admin2_pcode IS NULL AND admin1_name_en IS NULL AND admin1_pcode IS NULL
     AND admin0_name_en IS NULL AND admin0_pcode IS NULL AND total_pop IS NULL THEN 'blank_row'
    WHEN total_pop IS NULL OR trim(replace(total_pop, ',', ''), {_BLANKS}) IN ('', '-')
      THEN 'missing_total'
    ELSE 'unparsable_total' END AS reason
FROM census_units WHERE ({_PARSED_TOTAL}) IS NULL"""

# ------------------------------------------------------------------ rule forecasts

_RULE = f"""
SELECT *, CASE WHEN future_population > 50 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction
FROM ({COMPOUND_GROWTH_SQL})"""

URBAN_TRANSITIONS_SQL = f"""
SELECT tile_id, px_row, px_col, lat, lon, future_population FROM ({_RULE})
WHERE is_urban = 0 AND prediction = 1.0"""

RURAL_FILLER_CANDIDATES_SQL = f"""
SELECT tile_id, px_row, px_col, lat, lon, future_population FROM ({COMPOUND_GROWTH_SQL})
WHERE is_urban = 0 AND population > 2"""

DENSEST_RURAL_CELLS_SQL = f"""
SELECT tile_id, px_row, px_col, lat, lon, population, future_population,
       row_number() OVER (ORDER BY population DESC, tile_id, px_row, px_col)::INT AS rank
FROM ({COMPOUND_GROWTH_SQL}) WHERE is_urban = 0
QUALIFY rank <= 5000"""

THRESHOLD_TRANSITIONS_BY_TILE_SQL = f"""
SELECT tile_id, count(*) AS new_urban_cells, sum(future_population) AS new_urban_population,
       row_number() OVER (ORDER BY count(*) DESC, tile_id)::INT AS rank
FROM ({URBAN_TRANSITIONS_SQL}) GROUP BY tile_id"""

PERI_URBAN_BAND_SQL = f"""
SELECT tile_id, px_row, px_col, lat, lon, future_population, urban_probability FROM (
  SELECT *, CAST(future_population / (future_population + 50) AS FLOAT) AS urban_probability
  FROM ({FLAT_GROWTH_SQL}))
WHERE is_urban = 0 AND urban_probability >= CAST(0.40 AS FLOAT)
  AND urban_probability <= CAST(0.70 AS FLOAT)"""

SPRAWL_DENSEST_TOP_UP_SQL = f"""
WITH model AS ({URBAN_TRANSITIONS_SQL}),
filler AS (
  SELECT g.tile_id, g.px_row, g.px_col, g.lat, g.lon, g.future_population, g.population
  FROM ({COMPOUND_GROWTH_SQL}) g
  WHERE g.is_urban = 0 AND NOT EXISTS (
    SELECT 1 FROM model m WHERE m.tile_id = g.tile_id AND m.px_row = g.px_row
      AND m.px_col = g.px_col)),
ordered AS (
  SELECT tile_id, px_row, px_col, lat, lon, future_population, 'model' AS source,
         0 AS part, -future_population AS o1 FROM model
  UNION ALL
  SELECT tile_id, px_row, px_col, lat, lon, future_population, 'filler', 1, -population
  FROM filler)
SELECT tile_id, px_row, px_col, lat, lon, future_population, source FROM ordered
ORDER BY part, o1, tile_id, px_row, px_col LIMIT 5000"""

SPRAWL_SOURCE_SUMMARY_SQL = f"""
SELECT source, count(*) AS sprawl_cells, sum(future_population) AS future_population
FROM ({SPRAWL_DENSEST_TOP_UP_SQL}) GROUP BY source"""

# ------------------------------------------------------------------ rule metrics

CONFUSION_COUNTS_SQL = f"""
SELECT is_urban, prediction, count(*) AS cells FROM ({_RULE}) GROUP BY is_urban, prediction"""

_PIVOT = f"""
SELECT coalesce(sum(cells) FILTER (WHERE is_urban = 1 AND prediction = 1), 0)::DOUBLE AS tp,
       coalesce(sum(cells) FILTER (WHERE is_urban = 1 AND prediction = 0), 0)::DOUBLE AS fn,
       coalesce(sum(cells) FILTER (WHERE is_urban = 0 AND prediction = 1), 0)::DOUBLE AS fp,
       coalesce(sum(cells) FILTER (WHERE is_urban = 0 AND prediction = 0), 0)::DOUBLE AS tn,
       coalesce(sum(cells), 0)::DOUBLE AS n
FROM ({CONFUSION_COUNTS_SQL})"""

CLASSIFICATION_ACCURACY_SQL = f"""
SELECT n::BIGINT AS cells, (tp + tn)::BIGINT AS correct, (tp + tn) / nullif(n, 0) AS accuracy
FROM ({_PIVOT})"""

WEIGHTED_F1_SQL = f"""
WITH p AS ({_PIVOT}),
f AS (SELECT n,
  CASE WHEN tp + fn > 0 THEN (tp + fn) * (CASE WHEN
      (CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END) + tp / (tp + fn) > 0
    THEN 2 * (CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END) * (tp / (tp + fn))
         / ((CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END) + tp / (tp + fn))
    ELSE 0 END) ELSE 0 END AS wu,
  CASE WHEN tn + fp > 0 THEN (tn + fp) * (CASE WHEN
      (CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END) + tn / (tn + fp) > 0
    THEN 2 * (CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END) * (tn / (tn + fp))
         / ((CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END) + tn / (tn + fp))
    ELSE 0 END) ELSE 0 END AS wr
  FROM p)
SELECT CASE WHEN n > 0 THEN (wu + wr) / n END AS weighted_f1 FROM f"""

URBAN_RECALL_BASELINE_SQL = f"""
SELECT CASE WHEN n > 0 THEN (tp + tn) / n END AS accuracy,
       CASE WHEN n > 0 AND tp + fn > 0 THEN tp / (tp + fn) END AS urban_recall,
       CASE WHEN n > 0 THEN greatest(tp + fn, tn + fp) / n END AS majority_share,
       CASE WHEN n > 0 THEN (tp + tn) / n - greatest(tp + fn, tn + fp) / n END AS lift
FROM ({_PIVOT})"""

_YEARS = "(VALUES (1998), (2017), (2022), (2030)) y(year)"

POPULATION_TIMELINE_SQL = f"""
SELECT y.year::INT AS year,
       coalesce(sum(c.population * power(1.024, y.year - 2020)), 0) / 1000000 AS population_millions,
       CASE WHEN y.year < 2020 THEN 'back-cast' WHEN y.year = 2020 THEN 'base'
            ELSE 'projected' END AS status
FROM {_YEARS} LEFT JOIN ({CLEAN_CELLS_SQL}) c ON TRUE GROUP BY y.year"""

URBANIZATION_TREND_SQL = f"""
SELECT year::INT AS year, urban_pct, 100 - urban_pct AS rural_pct,
       CASE WHEN year < 2020 THEN 'back-cast' WHEN year = 2020 THEN 'base'
            ELSE 'projected' END AS status
FROM (
  SELECT y.year,
         100.0 * coalesce(sum(c.population * power(1.024, y.year - 2020)) FILTER (
           WHERE c.population * power(1.024, y.year - 2020) > 50), 0)
         / sum(c.population * power(1.024, y.year - 2020)) AS urban_pct
  FROM {_YEARS} LEFT JOIN ({CLEAN_CELLS_SQL}) c ON TRUE GROUP BY y.year)"""

YEAR_KPIS_SQL = f"""
SELECT p.year, p.population_millions, u.urban_pct, a.accuracy, p.status
FROM ({POPULATION_TIMELINE_SQL}) p JOIN ({URBANIZATION_TREND_SQL}) u ON p.year = u.year,
     ({CLASSIFICATION_ACCURACY_SQL}) a
WHERE p.year = 2030"""

DENSITY_CURVE_SQL = f"""
WITH v AS (SELECT density_score AS x FROM ({FEATURE_CELLS_SQL})),
s AS (SELECT count(*) AS n, stddev_samp(x) * power(count(*), -0.2) AS h, min(x) AS lo,
             max(x) AS hi FROM v),
g AS (SELECT i::INT AS point_index,
             s.lo - 3 * s.h + i * ((s.hi + 3 * s.h) - (s.lo - 3 * s.h)) / 199 AS gx, s.n, s.h
      FROM s, range(200) r(i) WHERE s.n >= 2 AND s.hi > s.lo)
SELECT point_index, gx AS x,
       sum(exp(-0.5 * ((gx - v.x) / h) * ((gx - v.x) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point_index, gx, n, h"""

# ------------------------------------------------------------------ stand-in clusters

_CENTRES = """
SELECT tile_id AS center_id,
       transform.d * width / 2 + transform.e * height / 2 + transform.f AS lat,
       transform.a * width / 2 + transform.b * height / 2 + transform.c AS lon
FROM raster_tiles"""

NEAREST_CENTRE_SQL = f"""
SELECT tile_id, px_row, px_col, lat, lon,
       arg_min(center_id, (d, center_id)) AS center_id, min(d) AS distance
FROM (
  SELECT p.*, c.center_id,
         (p.lat - c.lat) * (p.lat - c.lat) + (p.lon - c.lon) * (p.lon - c.lon) AS d
  FROM ({URBAN_TRANSITIONS_SQL}) p, ({_CENTRES}) c)
GROUP BY tile_id, px_row, px_col, lat, lon"""

CLUSTER_IMPACT_SQL = f"""
SELECT tile_id AS center_id, count(*) AS sprawl_pixels, sum(future_population) AS impacted_population
FROM ({URBAN_TRANSITIONS_SQL}) GROUP BY tile_id"""

CLUSTER_CENTRE_JOIN_SQL = f"""
SELECT i.*, {_round_text('c.lat', 4)} AS center_lat, {_round_text('c.lon', 4)} AS center_lon
FROM ({CLUSTER_IMPACT_SQL}) i JOIN ({_CENTRES}) c ON i.center_id = c.center_id"""

CLUSTER_RANK_SQL = f"""
SELECT *, row_number() OVER (ORDER BY sprawl_pixels DESC, center_id)::INT AS risk_rank
FROM ({CLUSTER_CENTRE_JOIN_SQL})"""

_TIERED = f"""
SELECT *, CASE WHEN risk_rank <= 3 THEN 'HIGH' WHEN risk_rank <= 7 THEN 'MEDIUM'
               ELSE 'LOWER' END AS risk_tier
FROM ({CLUSTER_RANK_SQL})"""

RISK_TIERS_SQL = f"SELECT center_id, risk_rank, risk_tier FROM ({_TIERED})"

TOP_CLUSTER_LABELS_SQL = f"""
SELECT center_id, risk_rank,
       '(' || printf('%.1f', {_round_text('center_lat', 1)}) || ', '
           || printf('%.1f', {_round_text('center_lon', 1)}) || ')' AS label,
       sprawl_pixels, risk_tier
FROM ({_TIERED}) WHERE risk_rank <= 15"""

RISK_REPORT_SQL = f"""
SELECT center_id, risk_rank, 'Center ' || center_id AS centre,
       sprawl_pixels || ' sq units' AS area,
       format('{{:,}}', trunc(impacted_population)::BIGINT) AS population,
       CASE WHEN max(sprawl_pixels) OVER () > min(sprawl_pixels) OVER ()
            THEN (sprawl_pixels - min(sprawl_pixels) OVER ())::DOUBLE
                 / (max(sprawl_pixels) OVER () - min(sprawl_pixels) OVER ())
            ELSE 0.0 END AS heat
FROM ({CLUSTER_RANK_SQL})"""

CENTRE_REPORT_FILES_SQL = f"""
SELECT center_id, risk_rank, risk_tier, sprawl_pixels, impacted_population, center_lat, center_lon
FROM ({_TIERED})"""

SILHOUETTE_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS i, tile_id AS c, lat, lon FROM ({URBAN_TRANSITIONS_SQL})),
sizes AS (SELECT c, count(*) AS n FROM p GROUP BY c),
means AS (
  SELECT a.i, a.c AS own, b.c AS other,
         avg((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) AS m
  FROM p a, p b GROUP BY a.i, a.c, b.c),
per_point AS (
  SELECT i, own, max(m) FILTER (WHERE own = other) AS a, min(m) FILTER (WHERE own <> other) AS b
  FROM means GROUP BY i, own),
scored AS (
  SELECT CASE WHEN s.n = 1 THEN 0.0
              WHEN greatest(a, b) = 0 THEN 0.0
              ELSE (b - a) / greatest(a, b) END AS s
  FROM per_point JOIN sizes s ON per_point.own = s.c)
SELECT CASE WHEN (SELECT count(*) FROM sizes) >= 2 THEN (SELECT avg(s) FROM scored) END
         AS silhouette,
       (SELECT count(*) FROM sizes) AS clusters"""

MODEL_GRADES_SQL = f"""
WITH m AS (
  SELECT 'accuracy' AS metric, accuracy AS value FROM ({CLASSIFICATION_ACCURACY_SQL})
  UNION ALL SELECT 'weighted_f1', weighted_f1 FROM ({WEIGHTED_F1_SQL})
  UNION ALL SELECT 'silhouette', silhouette FROM ({SILHOUETTE_SQL}))
SELECT metric, value, CASE
    WHEN value IS NULL THEN NULL
    WHEN metric = 'accuracy' THEN CASE WHEN value > 0.85 THEN 'EXCELLENT'
                                       WHEN value > 0.70 THEN 'GOOD' ELSE 'NEEDS TUNING' END
    WHEN metric = 'silhouette' THEN CASE WHEN value > 0.5 THEN 'STRONG'
                                         WHEN value > 0.25 THEN 'MODERATE' ELSE 'WEAK' END
  END AS grade
FROM m"""

MAP_LAYERS_SQL = f"""
SELECT 'peri_urban' AS layer, 1 AS z_order, tile_id, px_row, px_col, NULL::BIGINT AS center_id,
       lat, lon, future_population, NULL::VARCHAR AS label FROM ({PERI_URBAN_BAND_SQL})
UNION ALL
SELECT 'sprawl', 2, tile_id, px_row, px_col, NULL, lat, lon, future_population, NULL
FROM ({SPRAWL_DENSEST_TOP_UP_SQL})
UNION ALL
SELECT 'centre', 3, NULL, NULL, NULL, center_id, center_lat, center_lon, NULL,
       'Center ' || center_id FROM ({CLUSTER_CENTRE_JOIN_SQL})"""

# Stored columns of the raw tables with their Spark type names, in stored order.
PROFILED_COLUMNS = [
    ("raster_pixels", "tile_id", "bigint"), ("raster_pixels", "px_row", "int"),
    ("raster_pixels", "px_col", "int"), ("raster_pixels", "value", "float"),
    ("raster_tiles", "tile_id", "bigint"), ("raster_tiles", "file_path", "string"),
    ("raster_tiles", "width", "int"), ("raster_tiles", "height", "int"),
    ("raster_tiles", "transform",
     "struct<a:double,b:double,c:double,d:double,e:double,f:double>"),
    ("raster_tiles", "nodata", "double"), ("raster_tiles", "dtype", "string"),
    ("raster_tiles", "crs", "string"), ("raster_tiles", "ingested_at", "timestamp"),
    ("census_units", "admin3_name_en", "string"), ("census_units", "admin3_pcode", "string"),
    ("census_units", "admin2_name_en", "string"), ("census_units", "admin2_pcode", "string"),
    ("census_units", "admin1_name_en", "string"), ("census_units", "admin1_pcode", "string"),
    ("census_units", "admin0_name_en", "string"), ("census_units", "admin0_pcode", "string"),
    ("census_units", "total_pop", "string"),
]


def _profile_row(table: str, column: str, kind: str) -> str:
    nan = (f"count(*) FILTER (WHERE isnan({column}))" if kind in ("float", "double")
           else "NULL::BIGINT")
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS column_type,"
            f" count(*) AS row_count, count(*) FILTER (WHERE {column} IS NULL) AS null_count,"
            f" {nan} AS nan_count FROM {table}")


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(_profile_row(*c) for c in PROFILED_COLUMNS)

CENSUS_INGEST_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, 'string' AS column_type, {i}::INT AS position,"
    f" (SELECT count(*) FROM census_units) AS row_count,"
    f" (SELECT count(*) FROM raster_tiles WHERE lower(file_path) LIKE '%.tif') AS raster_files"
    for i, (t, c, _) in enumerate([x for x in PROFILED_COLUMNS if x[0] == "census_units"],
                                  start=1))

WINDOW_METADATA_AUDIT_SQL = """
WITH t AS (
  SELECT *, CASE WHEN upper(trim(crs)) IN ('EPSG:4326', 'WGS 84', 'WGS84', 'WGS_1984')
                 THEN 'EPSG:4326' ELSE upper(trim(crs)) END AS canonical,
         date_diff('day', (SELECT min(CAST(ingested_at AS DATE)) FROM raster_tiles),
                   CAST(ingested_at AS DATE)) AS lag
  FROM raster_tiles)
SELECT tile_id, file_path, crs AS crs_stored, canonical AS crs, crs <> canonical AS crs_respelled,
       canonical <> 'EPSG:4326' AS crs_unknown, nodata IS NULL AS nodata_missing,
       lag::INT AS lag_days, lag > 14 AS late
FROM t"""

EXPECTED = {
    "table_profile": TABLE_PROFILE_SQL,
    "census_ingest_profile": CENSUS_INGEST_PROFILE_SQL,
    "window_metadata_audit": WINDOW_METADATA_AUDIT_SQL,
    "populated_pixels": POPULATED_PIXELS_SQL,
    "pixel_coordinates": PIXEL_COORDINATES_SQL,
    "bbox_clip_cells": BBOX_CLIP_CELLS_SQL,
    "complete_cells": COMPLETE_CELLS_SQL,
    "standardized_cells": STANDARDIZED_CELLS_SQL,
    "raster_clean_cells": CLEAN_CELLS_SQL,
    "grid_id_cells": GRID_ID_CELLS_SQL,
    "urban_labels": URBAN_LABELS_SQL,
    "density_scores": DENSITY_SCORES_SQL,
    "feature_cells_build": FEATURE_CELLS_SQL,
    "compound_growth_2030": COMPOUND_GROWTH_SQL,
    "flat_growth_scenario": FLAT_GROWTH_SQL,
    "grid_block_population": GRID_BLOCK_POPULATION_SQL,
    "urban_class_shares": URBAN_CLASS_SHARES_SQL,
    "tile_quality_report": TILE_QUALITY_SQL,
    "raster_file_discovery": RASTER_FILE_DISCOVERY_SQL,
    "census_header_trim": CENSUS_HEADER_TRIM_SQL,
    "census_counts_parsed": CENSUS_COUNTS_PARSED_SQL,
    "census_sex_split": CENSUS_SEX_SPLIT_SQL,
    "census_totals": CENSUS_TOTALS_SQL,
    "census_admin_rollup": CENSUS_ADMIN_ROLLUP_SQL,
    "census_projection_report": CENSUS_PROJECTION_REPORT_SQL,
    "census_validation": CENSUS_VALIDATION_SQL,
    "urban_transitions_standin": URBAN_TRANSITIONS_SQL,
    "rural_filler_candidates": RURAL_FILLER_CANDIDATES_SQL,
    "densest_rural_cells": DENSEST_RURAL_CELLS_SQL,
    "threshold_transitions_by_tile": THRESHOLD_TRANSITIONS_BY_TILE_SQL,
    "peri_urban_band_standin": PERI_URBAN_BAND_SQL,
    "sprawl_densest_top_up_standin": SPRAWL_DENSEST_TOP_UP_SQL,
    "sprawl_source_summary": SPRAWL_SOURCE_SUMMARY_SQL,
    "confusion_counts_standin": CONFUSION_COUNTS_SQL,
    "classification_accuracy_standin": CLASSIFICATION_ACCURACY_SQL,
    "weighted_f1_standin": WEIGHTED_F1_SQL,
    "urban_recall_baseline_standin": URBAN_RECALL_BASELINE_SQL,
    "population_timeline": POPULATION_TIMELINE_SQL,
    "urbanization_trend": URBANIZATION_TREND_SQL,
    "year_kpis": YEAR_KPIS_SQL,
    "density_curve": DENSITY_CURVE_SQL,
    "nearest_centre_assignment": NEAREST_CENTRE_SQL,
    "cluster_impact_standin": CLUSTER_IMPACT_SQL,
    "cluster_centre_join": CLUSTER_CENTRE_JOIN_SQL,
    "cluster_rank_standin": CLUSTER_RANK_SQL,
    "risk_tiers": RISK_TIERS_SQL,
    "top_cluster_labels": TOP_CLUSTER_LABELS_SQL,
    "risk_report": RISK_REPORT_SQL,
    "centre_report_files": CENTRE_REPORT_FILES_SQL,
    "silhouette_standin": SILHOUETTE_SQL,
    "model_grades": MODEL_GRADES_SQL,
    "map_layers_standin": MAP_LAYERS_SQL,
}
