"""DuckDB SQL stating what each job in `jobs` returns, over the same input tables.

Each statement reads the tables as views named after them (position_reports,
type_overrides, sea_areas, csv_lines) and is written directly from the rules,
with plain window functions and self-joins, independently of the Spark plans.
They serve as checks of the jobs on small tables.
"""

from __future__ import annotations

from math import cos, radians

from closequarters.config import (
    DEFAULT_LENGTH_M, EARTH_RADIUS_M, METRES_PER_DEGREE_LAT, METRES_PER_NM, MMSI_MAX, MMSI_MIN, SOG_MAX, SOG_MIN,
    StudyArea, metres_to_lat_degrees, metres_to_lon_degrees,
)

AREA = StudyArea()
LAT_MIN, LAT_MAX, LON_MIN, LON_MAX = AREA.box()
PAIR_LAT = metres_to_lat_degrees(300.0)
PAIR_LON = metres_to_lon_degrees(300.0, AREA.center_lat)


def _dec(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(trim({c}) AS DOUBLE) END"


def _id(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"


def _time(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime(trim({c}), '%d/%m/%Y %H:%M:%S') END"
    )


def _hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"(sin(radians({lat2} - {lat1}) / 2) * sin(radians({lat2} - {lat1}) / 2) + cos(radians({lat1})) * "
        f"cos(radians({lat2})) * sin(radians({lon2} - {lon1}) / 2) * sin(radians({lon2} - {lon1}) / 2))"
    )
    return f"({2 * EARTH_RADIUS_M!r} * asin(sqrt(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)))"


def _typed_select(ts, mmsi, lat, lon, name, sog, heading, cog, length, nav, ship) -> str:
    return (
        f"{_time(ts)} AS ts, {_id(mmsi)} AS mmsi, {_dec(lat)} AS lat, {_dec(lon)} AS lon, {name} AS name, "
        f"{_dec(sog)} AS sog, {_dec(heading)} AS heading_raw, {_dec(cog)} AS cog, "
        f"coalesce({_dec(length)}, {DEFAULT_LENGTH_M!r}) AS length_m, {nav} AS nav_status, {ship} AS ship_type"
    )


TYPED_COLUMNS = "ts, mmsi, lat, lon, name, sog, heading_raw, cog, length_m, nav_status"

PARSED_CTE = f"""
raw_typed AS (
  SELECT report_id, {_typed_select('ts', 'mmsi', 'latitude', 'longitude', 'name', 'sog', 'heading', 'cog', 'length',
                                   'nav_status', 'ship_type')}
  FROM position_reports
),
parsed AS (
  SELECT r.report_id, r.ts, r.mmsi, r.lat, r.lon, r.name, r.sog, r.heading_raw, r.cog, r.length_m, r.nav_status,
         coalesce(o.vessel_type, r.ship_type, 'Unknown') AS vessel_type
  FROM raw_typed r LEFT JOIN type_overrides o ON o.mmsi = r.mmsi
)"""

SPLIT = (
    "list_transform(regexp_extract_all(',' || {c}, ',(\"(?:[^\"]|\"\")*\"?|[^,]*)', 1), "
    "lambda x: CASE WHEN starts_with(x, '\"') THEN nullif(replace(regexp_extract(x, '^\"((?:[^\"]|\"\")*)\"?$', 1), "
    "'\"\"', '\"'), '') ELSE nullif(x, '') END)"
)

HEADERS_CTE = f"""
headers AS (
  SELECT file_name, {SPLIT.format(c='line')} AS header FROM csv_lines WHERE line_no = 1
),
header_pos AS (
  SELECT file_name, header,
         coalesce(list_position(header, '# Timestamp'), list_position(header, 'Timestamp')) AS i_time,
         coalesce(list_position(header, 'Ship type'), list_position(header, 'Vessel type')) AS i_type,
         list_position(header, 'MMSI') AS i_mmsi, list_position(header, 'Latitude') AS i_lat,
         list_position(header, 'Longitude') AS i_lon, list_position(header, 'SOG') AS i_sog,
         list_position(header, 'COG') AS i_cog, list_position(header, 'Heading') AS i_heading,
         list_position(header, 'Length') AS i_length, list_position(header, 'Name') AS i_name,
         list_position(header, 'Navigational status') AS i_nav
  FROM headers
)"""

FILE_PARSED_CTE = f"""{HEADERS_CTE},
file_fields AS (
  SELECT l.file_name, l.line_no, {SPLIT.format(c='l.line')} AS f, h.*
  FROM csv_lines l JOIN header_pos h USING (file_name)
  WHERE l.line_no > 1 AND l.line <> ''
),
file_typed AS (
  SELECT file_name, line_no, {_typed_select('f[i_time]', 'f[i_mmsi]', 'f[i_lat]', 'f[i_lon]', 'f[i_name]', 'f[i_sog]',
                                             'f[i_heading]', 'f[i_cog]', 'f[i_length]', 'f[i_nav]', 'f[i_type]')}
  FROM file_fields
),
file_parsed AS (
  SELECT r.file_name, r.line_no, r.ts, r.mmsi, r.lat, r.lon, r.name, r.sog, r.heading_raw, r.cog, r.length_m,
         r.nav_status, coalesce(o.vessel_type, r.ship_type, 'Unknown') AS vessel_type
  FROM file_typed r LEFT JOIN type_overrides o ON o.mmsi = r.mmsi
)"""

VALID = f"mmsi BETWEEN {MMSI_MIN} AND {MMSI_MAX} AND ts IS NOT NULL AND sog BETWEEN {SOG_MIN!r} AND {SOG_MAX!r}"
IN_BOX = f"lat BETWEEN {LAT_MIN!r} AND {LAT_MAX!r} AND lon BETWEEN {LON_MIN!r} AND {LON_MAX!r}"
IN_CIRCLE = f"{IN_BOX} AND {_hav(repr(AREA.center_lat), repr(AREA.center_lon), 'lat', 'lon')} <= {AREA.radius_m!r}"
HEADING = "CASE WHEN heading_raw IS NOT NULL AND heading_raw <= 360 THEN heading_raw ELSE coalesce(cog, 0.0) END"
DELTA = (
    "CASE WHEN prev_cog IS NULL THEN 0.0 WHEN abs(cog - prev_cog) > 180 THEN 360 - abs(cog - prev_cog) "
    "ELSE abs(cog - prev_cog) END"
)


def tracks_cte(source: str = "parsed", geofence: str = IN_BOX, key: str = "report_id", scope: str = "") -> str:
    """kept/tracks CTEs; `scope` is a leading partition column list ending in a comma."""
    return f"""
kept AS (
  SELECT *, {HEADING} AS heading FROM {source} WHERE {VALID} AND {geofence}
),
tracks_lag AS (
  SELECT *, lag(cog) OVER (PARTITION BY {scope} mmsi ORDER BY ts, {key}) AS prev_cog FROM kept
),
tracks AS (SELECT *, {DELTA} AS cog_delta FROM tracks_lag)"""


CARGO = "contains(lower({s}.vessel_type), 'cargo')"
TUG = "contains(lower({s}.vessel_type), 'tug')"
WORK = " OR ".join(
    f"contains(lower({{s}}.vessel_type), '{k}')" for k in ("tug", "towing", "craft", "work", "service", "other", "unknown")
)


def _side_cols(s: str, key_cols: list[str]) -> str:
    cols = [*key_cols, "mmsi", "name", "ts", "lat", "lon", "sog", "heading", "length_m", "cog_delta"]
    return ", ".join(f"{s}.{c} AS {c}_{s}" for c in cols)


def candidates_cte(symmetric: bool = False, tolerance: int = 0, heading_band: bool = True,
                   key_cols: tuple[str, ...] = ("report_id",), scope: str = "", pair_lon: str = repr(PAIR_LON)) -> str:
    role_a = WORK if symmetric else TUG
    bucket = "abs(a.bucket - b.bucket) <= 1" if tolerance else "a.bucket = b.bucket"
    band = "AND abs(a.heading - b.heading) > 36 AND abs(a.heading - b.heading) < 324" if heading_band else ""
    same_scope = " ".join(f"AND a.{c.strip()} = b.{c.strip()}" for c in scope.split(",") if c.strip())
    return f"""
bucketed AS (SELECT *, CAST(floor(epoch(ts) / 60) AS BIGINT) AS bucket FROM tracks),
candidates AS (
  SELECT {'a.' + scope.strip().rstrip(',') + ',' if scope.strip() else ''} {_side_cols('a', list(key_cols))}, {_side_cols('b', list(key_cols))}
  FROM bucketed a JOIN bucketed b
    ON {bucket} {same_scope} AND a.mmsi < b.mmsi {band}
   AND abs(a.lat - b.lat) <= {PAIR_LAT!r} AND abs(a.lon - b.lon) <= {pair_lon.replace('{s}', 'a')}
   AND a.sog + b.sog >= 14.0
   AND (({CARGO.format(s='a')} AND ({WORK.format(s='b')})) OR (({role_a.format(s='a')}) AND {CARGO.format(s='b')}))
)"""


def verified_cte(source: str = "candidates", scope: str = "", key_cols: tuple[str, ...] = ("report_id",)) -> str:
    ka = ", ".join(f"{k}_a" for k in key_cols)
    kb = ", ".join(f"{k}_b" for k in key_cols)
    return f"""
with_sep AS (SELECT *, {_hav('lat_a', 'lon_a', 'lat_b', 'lon_b')} AS sep_m FROM {source}),
verified AS (
  SELECT {scope} {ka}, mmsi_a, name_a, ts_a, lat_a, lon_a, sog_a, heading_a, length_m_a,
         {kb}, mmsi_b, name_b, ts_b, lat_b, lon_b, sog_b, heading_b, length_m_b, sep_m,
         coalesce(cog_delta_a, 0) >= 15 OR coalesce(cog_delta_b, 0) >= 15 AS sharp_turn,
         greatest(coalesce(cog_delta_a, 0), coalesce(cog_delta_b, 0)) AS max_cog_delta
  FROM with_sep
  WHERE NOT isnan(length_m_a) AND NOT isnan(length_m_b) AND sep_m <= (length_m_a + length_m_b) / 2 + 50
)"""


EID = "CAST(mmsi_a AS VARCHAR) || '-' || CAST(mmsi_b AS VARCHAR) || '-' || CAST(CAST(epoch(ts_a) AS BIGINT) AS VARCHAR)"


def per_pair_cte(scope: str = "", key_cols: tuple[str, ...] = ("report_id",)) -> str:
    ka = ", ".join(f"{k}_a" for k in key_cols)
    kb = ", ".join(f"{k}_b" for k in key_cols)
    return f"""
per_pair_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {scope} mmsi_a, mmsi_b
                               ORDER BY round(sep_m, 6), ts_a, ts_b, {ka}, {kb}) AS rn
  FROM verified
),
per_pair AS (SELECT {EID} AS encounter_id, * EXCLUDE (rn) FROM per_pair_ranked WHERE rn = 1)"""


def top1_cte(key_cols: tuple[str, ...] = ("report_id",)) -> str:
    ka = ", ".join(f"{k}_a" for k in key_cols)
    kb = ", ".join(f"{k}_b" for k in key_cols)
    return f"""
per_pair AS (
  SELECT {EID} AS encounter_id, * FROM verified
  ORDER BY round(sep_m, 6), mmsi_a, mmsi_b, ts_a, ts_b, {ka}, {kb} LIMIT 1
)"""


def reconstruction_cte(scope: str = "", key: str = "report_id") -> str:
    sc = scope.strip().rstrip(",")
    sel = (sc + ",") if sc else ""
    on_scope = " ".join(f"AND t.{c.strip()} = e.{c.strip()}" for c in sc.split(",") if c.strip())
    using = (sc + ", ") if sc else ""
    return f"""
sides AS (
  SELECT {sel} encounter_id, ts_a, 'a' AS side, mmsi_a AS mmsi FROM per_pair
  UNION ALL SELECT {sel} encounter_id, ts_a, 'b' AS side, mmsi_b AS mmsi FROM per_pair
),
excerpts AS (
  SELECT {', '.join('e.' + c.strip() for c in sc.split(',') if c.strip()) + ',' if sc else ''}
         e.encounter_id, e.side, t.{key}, t.mmsi, t.ts, t.lat, t.lon, t.sog, t.cog, t.heading
  FROM tracks t JOIN sides e
    ON t.mmsi = e.mmsi {on_scope}
   AND t.ts BETWEEN e.ts_a - INTERVAL 600 SECOND AND e.ts_a + INTERVAL 600 SECOND
),
speed AS (
  SELECT *, sog - lag(sog) OVER (PARTITION BY {scope} encounter_id, side ORDER BY ts, {key}) AS sog_delta FROM excerpts
),
decel AS (
  SELECT {sel} encounter_id, side, count(*) AS reports, min(sog_delta) AS min_sog_delta FROM speed
  GROUP BY ALL
),
merged AS (
  SELECT {sel} encounter_id, side, ts, avg(lat) AS lat, avg(lon) AS lon, count(*) AS reports FROM excerpts GROUP BY ALL
),
counts AS (
  SELECT {sel} e.encounter_id,
         coalesce((SELECT count(*) FROM excerpts x WHERE x.encounter_id = e.encounter_id AND x.side = 'a'
                   {' '.join(f'AND x.{c.strip()} = e.{c.strip()}' for c in sc.split(',') if c.strip())}), 0) AS n_a,
         coalesce((SELECT count(*) FROM excerpts x WHERE x.encounter_id = e.encounter_id AND x.side = 'b'
                   {' '.join(f'AND x.{c.strip()} = e.{c.strip()}' for c in sc.split(',') if c.strip())}), 0) AS n_b
  FROM per_pair e
),
grid AS (
  SELECT {sel} encounter_id, step, ts_a - INTERVAL 600 SECOND + step * INTERVAL 5 SECOND AS ts
  FROM (SELECT {sel} encounter_id, ts_a, unnest(range(0, 241)) AS step FROM per_pair)
),
united AS (
  SELECT {sel} encounter_id, side, ts, 0 AS g, epoch(ts) AS t, lat, lon FROM merged
  UNION ALL
  SELECT {sel} encounter_id, s.side, ts, 1 AS g, NULL, NULL, NULL FROM grid, (VALUES ('a'), ('b')) s(side)
),
looked AS (
  SELECT *,
    last_value(t IGNORE NULLS) OVER back AS t0, last_value(lat IGNORE NULLS) OVER back AS lat0,
    last_value(lon IGNORE NULLS) OVER back AS lon0,
    first_value(t IGNORE NULLS) OVER fwd AS t1, first_value(lat IGNORE NULLS) OVER fwd AS lat1,
    first_value(lon IGNORE NULLS) OVER fwd AS lon1
  FROM united
  WINDOW back AS (PARTITION BY {scope} encounter_id, side ORDER BY ts, g ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         fwd AS (PARTITION BY {scope} encounter_id, side ORDER BY ts, g DESC ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
resampled AS (
  SELECT {sel} encounter_id, side, ts,
    CASE WHEN t0 IS NULL THEN NULL WHEN t1 IS NULL OR t1 = t0 THEN lat0
         ELSE lat0 + (lat1 - lat0) * (epoch(ts) - t0) / (t1 - t0) END AS lat,
    CASE WHEN t0 IS NULL THEN NULL WHEN t1 IS NULL OR t1 = t0 THEN lon0
         ELSE lon0 + (lon1 - lon0) * (epoch(ts) - t0) / (t1 - t0) END AS lon
  FROM looked WHERE g = 1
),
profile AS (
  SELECT {', '.join('a.' + c.strip() for c in sc.split(',') if c.strip()) + ',' if sc else ''}
         a.encounter_id, a.ts, a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b, b.lon AS lon_b,
         {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS sep_m
  FROM resampled a JOIN resampled b USING ({using}encounter_id, ts)
  JOIN counts c USING ({using}encounter_id)
  WHERE a.side = 'a' AND b.side = 'b' AND c.n_a > 1 AND c.n_b > 1
),
cpa_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {scope} encounter_id ORDER BY round(sep_m, 6), ts) AS rn
  FROM profile WHERE sep_m IS NOT NULL
),
cpa AS (
  SELECT {sel} encounter_id, ts AS cpa_ts, sep_m AS cpa_sep_m, lat_a AS cpa_lat, lon_a AS cpa_lon
  FROM cpa_ranked WHERE rn = 1
),
recon AS (
  SELECT {', '.join('e.' + c.strip() for c in sc.split(',') if c.strip()) + ',' if sc else ''}
    e.encounter_id, e.mmsi_a, e.mmsi_b, e.name_a, e.name_b, e.ts_a, e.sep_m, e.lat_a, e.lon_a, e.max_cog_delta,
    e.sharp_turn, c.n_a, c.n_b,
    coalesce(p.cpa_ts, e.ts_a) AS cpa_ts, coalesce(p.cpa_sep_m, e.sep_m) AS cpa_sep_m,
    CASE WHEN p.cpa_ts IS NULL THEN e.lat_a ELSE p.cpa_lat END AS cpa_lat,
    CASE WHEN p.cpa_ts IS NULL THEN e.lon_a ELSE p.cpa_lon END AS cpa_lon,
    p.cpa_ts IS NOT NULL AS interpolated,
    da.min_sog_delta AS min_sog_delta_a, db.min_sog_delta AS min_sog_delta_b
  FROM per_pair e
  JOIN counts c USING ({using}encounter_id)
  LEFT JOIN cpa p USING ({using}encounter_id)
  LEFT JOIN decel da ON da.encounter_id = e.encounter_id AND da.side = 'a' {' '.join(f'AND da.{c.strip()} = e.{c.strip()}' for c in sc.split(',') if c.strip())}
  LEFT JOIN decel db ON db.encounter_id = e.encounter_id AND db.side = 'b' {' '.join(f'AND db.{c.strip()} = e.{c.strip()}' for c in sc.split(',') if c.strip())}
)"""


INCIDENT_SELECT = """encounter_id, mmsi_a, mmsi_b, name_a, name_b, ts_a AS match_ts, sep_m AS match_sep_m, cpa_ts,
       cpa_sep_m, cpa_lat, cpa_lon, min_sog_delta_a, min_sog_delta_b, max_cog_delta, sharp_turn, interpolated"""

TRACK_SELECT = (
    "report_id, ts, mmsi, lat, lon, name, sog, heading_raw, cog, length_m, nav_status, vessel_type, heading, "
    "prev_cog, cog_delta"
)

BASE = f"{PARSED_CTE},{tracks_cte()}"
PAIRED = f"{BASE},{candidates_cte()},{verified_cte()}"
PER_PAIR = f"{PAIRED},{per_pair_cte()}"
RECON = f"{PER_PAIR},{reconstruction_cte()}"

PARSE_REPORTS_SQL = f"WITH {PARSED_CTE} SELECT * FROM parsed"
CLEAN_TRACKS_SQL = f"WITH {BASE} SELECT {TRACK_SELECT} FROM tracks"
CLEAN_TRACKS_RADIUS_SQL = f"WITH {PARSED_CTE},{tracks_cte(geofence=IN_CIRCLE)} SELECT {TRACK_SELECT} FROM tracks"
DOWNSAMPLE_TRACKS_SQL = f"""WITH {BASE},
ranked AS (
  SELECT *, CAST(floor(epoch(ts) / 60) AS BIGINT) AS bucket,
         row_number() OVER (PARTITION BY mmsi, CAST(floor(epoch(ts) / 60) AS BIGINT) ORDER BY ts, report_id) AS rn
  FROM tracks
)
SELECT mmsi, bucket, report_id, ts, lat, lon, sog, cog, heading, cog_delta FROM ranked WHERE rn = 1"""
COURSE_ANOMALIES_SQL = f"""WITH {BASE}
SELECT report_id, mmsi, ts, lat, lon, sog, cog, prev_cog, cog_delta FROM tracks WHERE cog_delta >= 15"""
VESSEL_KINEMATICS_SQL = f"""WITH {BASE},
d AS (SELECT *, sog - lag(sog) OVER (PARTITION BY mmsi ORDER BY ts, report_id) AS sog_delta FROM tracks)
SELECT mmsi, count(*) AS reports, min(ts) AS first_ts, max(ts) AS last_ts, max(sog) AS max_sog,
       min(sog_delta) AS min_sog_delta, max(cog_delta) AS max_cog_delta,
       count(*) FILTER (WHERE cog_delta >= 15) AS sharp_turns
FROM d GROUP BY mmsi"""
VESSEL_ROLES_SQL = f"""WITH {PARSED_CTE}
SELECT DISTINCT vessel_type, {CARGO.format(s='parsed')} AS is_cargo, {TUG.format(s='parsed')} AS is_tug,
       ({WORK.format(s='parsed')}) AS is_workboat
FROM parsed"""
REPORT_VALIDATION_SQL = f"""WITH {PARSED_CTE}
SELECT report_id, mmsi,
  CASE WHEN mmsi IS NULL OR mmsi NOT BETWEEN {MMSI_MIN} AND {MMSI_MAX} THEN 'bad_mmsi'
       WHEN ts IS NULL THEN 'bad_time'
       WHEN lat IS NULL OR lon IS NULL THEN 'bad_position'
       WHEN NOT ({IN_BOX}) THEN 'outside_area'
       WHEN sog IS NULL OR sog NOT BETWEEN {SOG_MIN!r} AND {SOG_MAX!r} THEN 'bad_speed'
       ELSE 'ok' END AS reason
FROM parsed"""
REJECTED_REPORT_COUNTS_SQL = f"""WITH v AS ({REPORT_VALIDATION_SQL})
SELECT reason, count(*) AS reports, count(DISTINCT mmsi) AS vessels FROM v GROUP BY reason"""

_PAIRS_ANY = f"""{BASE},
bucketed AS (SELECT *, CAST(floor(epoch(ts) / 60) AS BIGINT) AS bucket FROM tracks),
pairs AS (
  SELECT a.report_id AS report_id_a, b.report_id AS report_id_b, a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.bucket,
         a.ts AS ts_a, b.ts AS ts_b, {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS sep_m,
         a.length_m AS length_m_a, b.length_m AS length_m_b
  FROM bucketed a JOIN bucketed b
    ON a.bucket = b.bucket AND a.mmsi < b.mmsi
   AND abs(a.lat - b.lat) <= {PAIR_LAT!r} AND abs(a.lon - b.lon) <= {PAIR_LON!r}
)"""
PROXIMITY_PAIRS_SQL = f"WITH {_PAIRS_ANY} SELECT report_id_a, report_id_b, mmsi_a, mmsi_b, bucket FROM pairs"
CLOSE_CONTACTS_SQL = f"""WITH {_PAIRS_ANY}
SELECT report_id_a, report_id_b, mmsi_a, mmsi_b, ts_a, ts_b, sep_m FROM pairs
WHERE NOT isnan(length_m_a) AND NOT isnan(length_m_b) AND sep_m <= (length_m_a + length_m_b) / 2 + 50"""
ENCOUNTER_CANDIDATES_SQL = f"WITH {BASE},{candidates_cte()} SELECT * FROM candidates"
VERIFIED_ENCOUNTERS_SQL = f"WITH {PAIRED} SELECT * FROM verified"
VERIFIED_ENCOUNTERS_SYMMETRIC_SQL = f"WITH {BASE},{candidates_cte(symmetric=True)},{verified_cte()} SELECT * FROM verified"
VERIFIED_ENCOUNTERS_TOLERANT_SQL = f"WITH {BASE},{candidates_cte(tolerance=1)},{verified_cte()} SELECT * FROM verified"
NEAR_MISS_ALL_HEADINGS_SQL = f"WITH {BASE},{candidates_cte(heading_band=False)},{verified_cte()} SELECT * FROM verified"
CLOSEST_PER_PAIR_SQL = f"WITH {PER_PAIR} SELECT * FROM per_pair"
CLOSEST_ENCOUNTERS_SQL = f"WITH {PAIRED},{top1_cte()} SELECT * FROM per_pair"
VESSEL_ENCOUNTER_SUMMARY_SQL = f"""WITH {PAIRED},
both_sides AS (
  SELECT mmsi_a AS mmsi, mmsi_b AS partner, sep_m, sharp_turn FROM verified
  UNION ALL SELECT mmsi_b, mmsi_a, sep_m, sharp_turn FROM verified
)
SELECT mmsi, count(*) AS encounter_rows, count(DISTINCT partner) AS partners, min(sep_m) AS min_sep_m,
       count(*) FILTER (WHERE sharp_turn) AS sharp_turn_rows
FROM both_sides GROUP BY mmsi"""
ENCOUNTER_RATE_MAP_SQL = f"""WITH {PAIRED},
traffic AS (
  SELECT CAST(floor(lat * 20) AS BIGINT) AS cell_y, CAST(floor(lon * 10) AS BIGINT) AS cell_x, count(DISTINCT mmsi) AS vessels,
         count(DISTINCT (mmsi, floor(epoch(ts) / 60))) AS vessel_minutes
  FROM tracks GROUP BY ALL
),
met AS (
  SELECT CAST(floor(lat_a * 20) AS BIGINT) AS cell_y, CAST(floor(lon_a * 10) AS BIGINT) AS cell_x, count(DISTINCT (mmsi_a, mmsi_b)) AS n
  FROM verified GROUP BY ALL
)
SELECT cell_y, cell_x, vessels, vessel_minutes, coalesce(n, 0) AS pairs, coalesce(n, 0) * 60000 / vessel_minutes AS pairs_per_1000_hours
FROM traffic LEFT JOIN met USING (cell_y, cell_x)"""
VESSEL_LABELS_SQL = f"""WITH {PER_PAIR}
SELECT encounter_id,
  CASE WHEN name_a IS NULL OR name_a = '' THEN 'MMSI ' || CAST(mmsi_a AS VARCHAR) ELSE name_a END AS label_a,
  CASE WHEN name_b IS NULL OR name_b = '' THEN 'MMSI ' || CAST(mmsi_b AS VARCHAR) ELSE name_b END AS label_b
FROM per_pair"""
ENCOUNTER_TRACKS_SQL = f"WITH {RECON} SELECT * FROM excerpts"
ORDERED_TRACKS_SQL = f"""WITH {RECON}
SELECT *, row_number() OVER (PARTITION BY encounter_id, side ORDER BY ts, report_id) AS seq FROM excerpts"""
SPEED_CHANGES_SQL = f"WITH {RECON} SELECT * FROM speed"
DECELERATION_SQL = f"WITH {RECON} SELECT * FROM decel"
MERGE_SAME_TIME_SQL = f"WITH {RECON} SELECT * FROM merged"
TRACK_POINT_COUNTS_SQL = f"WITH {RECON} SELECT *, n_a > 1 AND n_b > 1 AS reconstructable FROM counts"
ENCOUNTER_TIME_GRID_SQL = f"WITH {RECON} SELECT * FROM grid"
RESAMPLE_TRACKS_SQL = f"WITH {RECON} SELECT * FROM resampled"
SEPARATION_PROFILE_SQL = f"WITH {RECON} SELECT * FROM profile"
SEPARATION_FLAGS_SQL = f"WITH {RECON} SELECT *, sep_m <= 60 AS below_limit FROM profile"
TIME_BELOW_LIMIT_SQL = f"""WITH {RECON}
SELECT encounter_id, count(*) FILTER (WHERE sep_m <= 60) AS instants_below,
       5 * count(*) FILTER (WHERE sep_m <= 60) AS seconds_below,
       min(ts) FILTER (WHERE sep_m <= 60) AS first_below_ts, max(ts) FILTER (WHERE sep_m <= 60) AS last_below_ts
FROM profile GROUP BY encounter_id"""
CLOSEST_APPROACH_SQL = f"WITH {RECON} SELECT * FROM cpa"
TRACK_EXTENT_SQL = f"""WITH {RECON}
SELECT encounter_id,
  min(lat) - greatest((max(lat) - min(lat)) * 0.35, 0.03) AS lat_min,
  max(lat) + greatest((max(lat) - min(lat)) * 0.35, 0.03) AS lat_max,
  min(lon) - greatest((max(lon) - min(lon)) * 0.35, 0.05) AS lon_min,
  max(lon) + greatest((max(lon) - min(lon)) * 0.35, 0.05) AS lon_max
FROM excerpts GROUP BY encounter_id"""
TRACK_ENDPOINTS_SQL = f"""WITH {RECON}
SELECT encounter_id, side,
  arg_min(ts, (ts, report_id)) AS first_ts, arg_min(lat, (ts, report_id)) AS first_lat,
  arg_min(lon, (ts, report_id)) AS first_lon,
  arg_max(ts, (ts, report_id)) AS last_ts, arg_max(lat, (ts, report_id)) AS last_lat,
  arg_max(lon, (ts, report_id)) AS last_lon
FROM excerpts GROUP BY encounter_id, side"""
RECONSTRUCT_ENCOUNTERS_SQL = f"""WITH {RECON}
SELECT encounter_id, mmsi_a, mmsi_b, n_a, n_b, cpa_ts, cpa_sep_m, cpa_lat, cpa_lon, interpolated,
       min_sog_delta_a, min_sog_delta_b
FROM recon"""
ENCOUNTER_MEETINGS_SQL = f"""WITH {PAIRED},
parted AS (
  SELECT *, CASE WHEN epoch(ts_a) - epoch(lag(ts_a) OVER w) <= 600 THEN 0 ELSE 1 END AS new
  FROM verified WINDOW w AS (PARTITION BY mmsi_a, mmsi_b ORDER BY ts_a, report_id_a, report_id_b)
),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY ts_a, report_id_a, report_id_b) AS meeting FROM parted
),
meetings AS (
  SELECT *, min(ts_a) OVER m AS start_ts, max(ts_a) OVER m AS end_ts, count(*) OVER m AS encounter_rows,
         row_number() OVER (PARTITION BY mmsi_a, mmsi_b, meeting
                            ORDER BY round(sep_m, 6), ts_a, ts_b, report_id_a, report_id_b) AS rn
  FROM numbered WINDOW m AS (PARTITION BY mmsi_a, mmsi_b, meeting)
),
per_pair AS (SELECT {EID} AS encounter_id, * FROM meetings WHERE rn = 1),{reconstruction_cte()}
SELECT encounter_id, r.mmsi_a, r.mmsi_b, start_ts, end_ts, encounter_rows, r.ts_a AS match_ts, r.sep_m AS match_sep_m,
       cpa_ts, cpa_sep_m, cpa_lat, cpa_lon, interpolated
FROM recon r JOIN per_pair USING (encounter_id)"""
_PLANE_LON = METRES_PER_DEGREE_LAT * cos(radians(AREA.center_lat))
COLLISION_WARNINGS_SQL = f"""WITH thinned AS ({DOWNSAMPLE_TRACKS_SQL}),
moving AS (
  SELECT *, sog * {METRES_PER_NM!r} / 3600 * sin(radians(cog)) AS east, sog * {METRES_PER_NM!r} / 3600 * cos(radians(cog)) AS north
  FROM thinned WHERE cog >= 0 AND cog < 360
),
pairs AS (
  SELECT bucket, a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, greatest(a.ts, b.ts) AS warn_ts, a.east - b.east AS vx, a.north - b.north AS vy,
    (a.lon - b.lon) * {_PLANE_LON!r} + a.east * (epoch(warn_ts) - epoch(a.ts)) - b.east * (epoch(warn_ts) - epoch(b.ts)) AS x,
    (a.lat - b.lat) * {METRES_PER_DEGREE_LAT!r} + a.north * (epoch(warn_ts) - epoch(a.ts)) - b.north * (epoch(warn_ts) - epoch(b.ts)) AS y
  FROM moving a JOIN moving b USING (bucket)
  WHERE a.mmsi < b.mmsi AND a.sog + b.sog >= 14 AND {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 3704
),
timed AS (
  SELECT *, CASE WHEN vx * vx + vy * vy = 0 THEN 0.0
                 ELSE least(600.0, greatest(0.0, -(x * vx + y * vy) / (vx * vx + vy * vy))) END AS seconds_to_cpa
  FROM pairs
)
SELECT bucket, mmsi_a, mmsi_b, warn_ts, sqrt((x + vx * seconds_to_cpa) ** 2 + (y + vy * seconds_to_cpa) ** 2) AS predicted_sep_m,
       seconds_to_cpa
FROM timed WHERE predicted_sep_m <= 60"""
INCIDENT_REPORT_ALL_SQL = f"WITH {RECON} SELECT {INCIDENT_SELECT} FROM recon"
INCIDENT_REPORT_SQL = f"WITH {PAIRED},{top1_cte()},{reconstruction_cte()} SELECT {INCIDENT_SELECT} FROM recon"
INCIDENT_REPORT_RADIUS_SQL = (
    f"WITH {PARSED_CTE},{tracks_cte(geofence=IN_CIRCLE)},{candidates_cte()},{verified_cte()},{per_pair_cte()},"
    f"{reconstruction_cte()} SELECT {INCIDENT_SELECT} FROM recon"
)

AREA_BOXES_SQL = f"""SELECT area_id, area_name,
  center_lat - radius_nm * {METRES_PER_NM!r} / {METRES_PER_DEGREE_LAT!r} AS lat_min,
  center_lat + radius_nm * {METRES_PER_NM!r} / {METRES_PER_DEGREE_LAT!r} AS lat_max,
  center_lon - radius_nm * {METRES_PER_NM!r} / ({METRES_PER_DEGREE_LAT!r} * cos(radians(center_lat))) AS lon_min,
  center_lon + radius_nm * {METRES_PER_NM!r} / ({METRES_PER_DEGREE_LAT!r} * cos(radians(center_lat))) AS lon_max
FROM sea_areas"""
AREA_TRAFFIC_SQL = f"""WITH {PARSED_CTE},
counted AS (
  SELECT p.mmsi, p.ts, a.area_id FROM parsed p JOIN sea_areas a
    ON {_hav('a.center_lat', 'a.center_lon', 'p.lat', 'p.lon')} <= a.radius_nm * {METRES_PER_NM!r}
  WHERE p.mmsi BETWEEN {MMSI_MIN} AND {MMSI_MAX} AND p.ts IS NOT NULL AND p.lat IS NOT NULL AND p.lon IS NOT NULL
    AND p.sog BETWEEN {SOG_MIN!r} AND {SOG_MAX!r}
)
SELECT area_id, CAST(ts AS DATE) AS day, count(*) AS reports, count(DISTINCT mmsi) AS vessels
FROM counted GROUP BY area_id, CAST(ts AS DATE)"""

_AREA_PARSED = f"""{PARSED_CTE},
boxes AS ({AREA_BOXES_SQL}),
area_parsed AS (
  SELECT b.area_id, 300.0 / ({METRES_PER_DEGREE_LAT!r} * cos(radians(s.center_lat))) AS pair_lon, p.*
  FROM parsed p JOIN boxes b ON p.lat BETWEEN b.lat_min AND b.lat_max AND p.lon BETWEEN b.lon_min AND b.lon_max
  JOIN sea_areas s ON s.area_id = b.area_id
)"""
INCIDENT_REPORT_BY_AREA_SQL = (
    f"WITH {_AREA_PARSED},{tracks_cte(source='area_parsed', geofence='TRUE', scope='area_id,')},"
    f"{candidates_cte(scope='area_id,', pair_lon='{s}.pair_lon')},{verified_cte(scope='area_id,')},"
    f"{per_pair_cte(scope='area_id,')},{reconstruction_cte(scope='area_id,')} "
    f"SELECT area_id, {INCIDENT_SELECT} FROM recon"
)

FILE_KEY = ("file_name", "line_no")
SCAN_REPORT_FILES_SQL = f"WITH {FILE_PARSED_CTE} SELECT * FROM file_parsed"
FILE_HEADER_VARIANTS_SQL = f"""WITH {HEADERS_CTE},
data AS (SELECT file_name, len({SPLIT.format(c='line')}) AS n FROM csv_lines WHERE line_no > 1 AND line <> '')
SELECT h.file_name, h.header[h.i_time] AS time_column, h.header[h.i_type] AS type_column,
       len(h.header) AS header_fields, count(d.n) AS data_lines, count(*) FILTER (WHERE d.n < len(h.header)) AS short_lines
FROM header_pos h LEFT JOIN data d USING (file_name)
GROUP BY h.file_name, h.header, h.i_time, h.i_type"""
INCIDENT_REPORT_FROM_FILES_SQL = (
    f"WITH {FILE_PARSED_CTE},{tracks_cte(source='file_parsed', key='file_name, line_no')},"
    f"{candidates_cte(key_cols=FILE_KEY)},{verified_cte(key_cols=FILE_KEY)},{top1_cte(key_cols=FILE_KEY)},"
    f"{reconstruction_cte(key='file_name, line_no')} SELECT {INCIDENT_SELECT} FROM recon"
)
WRITE_TRACKS_BY_DAY_SQL = f"""WITH {BASE}
SELECT CAST(ts AS DATE) AS day, count(*) AS tracks, count(DISTINCT mmsi) AS vessels FROM tracks GROUP BY 1"""


def duckdb_statements() -> dict[str, str]:
    """Job name to the DuckDB statement stating its result."""
    return {
        "parse_reports": PARSE_REPORTS_SQL,
        "clean_tracks": CLEAN_TRACKS_SQL,
        "clean_tracks_radius": CLEAN_TRACKS_RADIUS_SQL,
        "downsample_tracks": DOWNSAMPLE_TRACKS_SQL,
        "course_anomalies": COURSE_ANOMALIES_SQL,
        "vessel_kinematics": VESSEL_KINEMATICS_SQL,
        "vessel_roles": VESSEL_ROLES_SQL,
        "report_validation": REPORT_VALIDATION_SQL,
        "rejected_report_counts": REJECTED_REPORT_COUNTS_SQL,
        "proximity_pairs": PROXIMITY_PAIRS_SQL,
        "close_contacts": CLOSE_CONTACTS_SQL,
        "encounter_candidates": ENCOUNTER_CANDIDATES_SQL,
        "verified_encounters": VERIFIED_ENCOUNTERS_SQL,
        "verified_encounters_symmetric": VERIFIED_ENCOUNTERS_SYMMETRIC_SQL,
        "verified_encounters_tolerant": VERIFIED_ENCOUNTERS_TOLERANT_SQL,
        "near_miss_all_headings": NEAR_MISS_ALL_HEADINGS_SQL,
        "closest_per_pair": CLOSEST_PER_PAIR_SQL,
        "closest_encounters": CLOSEST_ENCOUNTERS_SQL,
        "vessel_encounter_summary": VESSEL_ENCOUNTER_SUMMARY_SQL,
        "encounter_rate_map": ENCOUNTER_RATE_MAP_SQL,
        "vessel_labels": VESSEL_LABELS_SQL,
        "encounter_tracks": ENCOUNTER_TRACKS_SQL,
        "ordered_tracks": ORDERED_TRACKS_SQL,
        "speed_changes": SPEED_CHANGES_SQL,
        "deceleration": DECELERATION_SQL,
        "merge_same_time": MERGE_SAME_TIME_SQL,
        "track_point_counts": TRACK_POINT_COUNTS_SQL,
        "encounter_time_grid": ENCOUNTER_TIME_GRID_SQL,
        "resample_tracks": RESAMPLE_TRACKS_SQL,
        "separation_profile": SEPARATION_PROFILE_SQL,
        "separation_flags": SEPARATION_FLAGS_SQL,
        "time_below_limit": TIME_BELOW_LIMIT_SQL,
        "closest_approach": CLOSEST_APPROACH_SQL,
        "track_extent": TRACK_EXTENT_SQL,
        "track_endpoints": TRACK_ENDPOINTS_SQL,
        "reconstruct_encounters": RECONSTRUCT_ENCOUNTERS_SQL,
        "encounter_meetings": ENCOUNTER_MEETINGS_SQL,
        "collision_warnings": COLLISION_WARNINGS_SQL,
        "incident_report": INCIDENT_REPORT_SQL,
        "incident_report_all": INCIDENT_REPORT_ALL_SQL,
        "incident_report_radius": INCIDENT_REPORT_RADIUS_SQL,
        "incident_report_by_area": INCIDENT_REPORT_BY_AREA_SQL,
        "area_boxes": AREA_BOXES_SQL,
        "area_traffic": AREA_TRAFFIC_SQL,
        "scan_report_files": SCAN_REPORT_FILES_SQL,
        "file_header_variants": FILE_HEADER_VARIANTS_SQL,
        "incident_report_from_files": INCIDENT_REPORT_FROM_FILES_SQL,
        "ingest_report_files": SCAN_REPORT_FILES_SQL,
        "write_tracks_by_day": WRITE_TRACKS_BY_DAY_SQL,
        "write_incident_tables": INCIDENT_REPORT_ALL_SQL,
    }
