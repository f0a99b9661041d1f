"""Reference SQL for the jobs, written for DuckDB over the input tables
(each registered as a view under its table name).

Each constant states, independently of the Spark code, what one job
returns; the tests run it and compare the rows.  Raw-line parsing is
restated here with DuckDB's own string functions.
"""

from __future__ import annotations

from logscope.functions.metrics import ALL_METRICS
from logscope.schema import AD_LOG_FIELD_NAMES, STRICT_UNCHECKED, field_type, numeric_fields

# ------------------------------------------------------------------ shared fragments

# Metric tests of the regional report under its SQL rules.
_SQL_RULE_METRICS = """
  CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS BIGINT) AS OriginalRequest,
  CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS BIGINT) AS ValidRequest,
  CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS BIGINT) AS AdvertisingRequest,
  CAST(count(*) FILTER (WHERE adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
                          AND isbid = 1 AND adorderid <> 0) AS BIGINT) AS NumberOfBids,
  CAST(count(*) FILTER (WHERE adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
                          AND iswin = 1) AS BIGINT) AS NumberOfSuccessfulBids,
  CAST(count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS BIGINT) AS ShowNumber,
  CAST(count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS BIGINT) AS PageView,
  CAST(count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1 AND isbilling = 1) AS BIGINT) AS MediaDisplayNumber,
  CAST(count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1 AND isbilling = 1) AS BIGINT) AS MediaHits,
  coalesce(sum(winprice / 1000) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0.0) AS Expense,
  coalesce(sum(adpayment / 1000) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0.0) AS Cost
"""

# Metric tests of the row-classifier job (first matching branch wins).
_FIRST_MATCH_METRICS = """
  CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS BIGINT) AS OriginalRequest,
  CAST(0 AS BIGINT) AS ValidRequest,
  CAST(0 AS BIGINT) AS AdvertisingRequest,
  CAST(count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1
                          AND ((isbid = 1 AND adorderid <> 0) OR iswin = 1)) AS BIGINT) AS NumberOfBids,
  CAST(count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1
                          AND NOT (isbid = 1 AND adorderid <> 0)) AS BIGINT) AS NumberOfSuccessfulBids,
  CAST(count(*) FILTER (WHERE requestmode IN (2, 3) AND iseffective = 1) AS BIGINT) AS ShowNumber,
  CAST(count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS BIGINT) AS PageView,
  CAST(count(*) FILTER (WHERE requestmode IN (2, 3) AND iseffective = 1 AND isbilling = 1) AS BIGINT)
    AS MediaDisplayNumber,
  CAST(count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1 AND isbilling = 1) AS BIGINT) AS MediaHits,
  coalesce(sum(winprice / 1000) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0.0) AS Expense,
  coalesce(sum(adpayment / 1000) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0.0) AS Cost
"""

# A JVM-style int: optional sign, ASCII digits, 32-bit range.
_INT_OK = "(regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS INTEGER) IS NOT NULL)"
# A JVM-style double: control characters and spaces around, optional sign,
# NaN / Infinity exactly, or decimal digits with optional exponent and d/f suffix.
_DOUBLE_RE = (
    r"[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)[\x00-\x20]*"
)
_DOUBLE_OK = "regexp_full_match({f}, '" + _DOUBLE_RE + "')"


def _int_value(f: str) -> str:
    return f"CASE WHEN {_INT_OK.format(f=f)} THEN TRY_CAST({f} AS INTEGER) ELSE 0 END"


def _double_value(f: str) -> str:
    core = f"regexp_replace(trim({f}, chr(32) || chr(9) || chr(10) || chr(13)), '[fFdD]$', '')"
    return f"CASE WHEN {_DOUBLE_OK.format(f=f)} THEN coalesce(TRY_CAST({core} AS DOUBLE), 0.0) ELSE 0.0 END"


def _field(pos: int) -> str:
    return f"f[{pos + 1}]"


_METRIC_FIELDS = {
    "requestmode": "int", "processnode": "int", "iseffective": "int", "isbilling": "int", "isbid": "int",
    "iswin": "int", "adorderid": "int", "adplatformproviderid": "int", "winprice": "double", "adpayment": "double",
}


def _parsed_lines_select(extra: str = "") -> str:
    cols = []
    for name, kind in _METRIC_FIELDS.items():
        f = _field(AD_LOG_FIELD_NAMES.index(name))
        cols.append(f"{_int_value(f) if kind == 'int' else _double_value(f)} AS {name}")
    for name in ("appid", "appname", "provincename", "cityname"):
        cols.append(f"{_field(AD_LOG_FIELD_NAMES.index(name))} AS {name}")
    return f"""
(SELECT {', '.join(cols)}{extra}
 FROM (SELECT log_file, string_split(value, ',') AS f FROM bid_log_lines) l
 WHERE len(f) >= 85)"""


_PARSED_LINES = _parsed_lines_select()

_APP_DICT = """
(SELECT appid, arg_max(appname, line_no) AS appname
 FROM (SELECT string_split(value, ':')[1] AS appid, string_split(value, ':')[2] AS appname, line_no
       FROM app_dict_lines)
 GROUP BY appid)"""

_RULES = """
(SELECT line_no, CAST(p[3] AS BIGINT) AS start_num, CAST(p[4] AS BIGINT) AS end_num,
        p[7] AS province, p[8] AS city
 FROM (SELECT line_no, string_split(value, '|') AS p FROM ip_rule_lines))"""

_HITS = """
(SELECT log_file, line_no, ip, substr(t, 1, 10) AS day,
        list_reduce(list_concat([CAST(0 AS BIGINT)],
                    list_transform(string_split(ip, '.'), lambda x: CAST(x AS BIGINT))), lambda a, b: (a << 8) | b) AS ip_num
 FROM (SELECT log_file, line_no, string_split(value, '|')[2] AS ip, string_split(value, '|')[1] AS t
       FROM access_log_lines))"""

_LOOKUP = f"""
(SELECT h.*, r.province, r.city, r.line_no AS rule_line_no
 FROM {_HITS} h LEFT JOIN {_RULES} r ON h.ip_num BETWEEN r.start_num AND r.end_num)"""


def _trimmed_tokens(col: str, sep: str) -> str:
    stripped = f"regexp_replace({col}, '{sep}+$', '')"
    return (
        f"CASE WHEN {col} = '' THEN [''] WHEN {stripped} = '' THEN CAST([] AS VARCHAR[]) "
        f"ELSE string_split({stripped}, '{sep}') END"
    )


# ------------------------------------------------------------------ ad reports

REGION_KPIS = f"SELECT provincename, cityname, {_SQL_RULE_METRICS} FROM bid_log GROUP BY provincename, cityname"

REGION_KPIS_FIRST_MATCH = (
    f"SELECT provincename, cityname, {_FIRST_MATCH_METRICS} FROM bid_log GROUP BY provincename, cityname"
)

AD_METRIC_FLAGS = """
SELECT sessionid, provincename, cityname,
  CAST(requestmode = 1 AND processnode >= 1 AS INTEGER) AS OriginalRequest,
  CAST(requestmode = 1 AND processnode >= 2 AS INTEGER) AS ValidRequest,
  CAST(requestmode = 1 AND processnode = 3 AS INTEGER) AS AdvertisingRequest,
  CAST(adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0
       AS INTEGER) AS NumberOfBids,
  CAST(adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND iswin = 1 AS INTEGER)
    AS NumberOfSuccessfulBids,
  CAST(requestmode = 2 AND iseffective = 1 AS INTEGER) AS ShowNumber,
  CAST(requestmode = 3 AND iseffective = 1 AS INTEGER) AS PageView,
  CAST(requestmode = 2 AND iseffective = 1 AND isbilling = 1 AS INTEGER) AS MediaDisplayNumber,
  CAST(requestmode = 3 AND iseffective = 1 AND isbilling = 1 AS INTEGER) AS MediaHits,
  CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN coalesce(winprice / 1000, 0.0) ELSE 0.0 END
    AS Expense,
  CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN coalesce(adpayment / 1000, 0.0) ELSE 0.0 END
    AS Cost
FROM bid_log
"""

REGION_KPIS_DAILY = f"""
SELECT substr(requestdate, 1, 10) AS day, provincename, cityname, {_SQL_RULE_METRICS}
FROM bid_log GROUP BY 1, 2, 3
"""

REGION_TOP_CITIES_BY_EXPENSE = f"""
SELECT provincename, cityname, Expense, CAST(rank AS INTEGER) AS rank FROM (
  SELECT provincename, cityname, Expense,
         row_number() OVER (PARTITION BY provincename ORDER BY Expense DESC, cityname ASC NULLS FIRST) AS rank
  FROM ({REGION_KPIS}))
WHERE rank <= 3
"""

APP_DICT_LOAD = f"SELECT appid, appname FROM {_APP_DICT}"

APP_DICT_CONFLICTS = """
SELECT appid, CAST(count(*) AS BIGINT) AS n_lines, list_sort(list_distinct(list(appname))) AS names,
       arg_max(appname, line_no) AS winner
FROM (SELECT string_split(value, ':')[1] AS appid, string_split(value, ':')[2] AS appname, line_no
      FROM app_dict_lines)
GROUP BY appid HAVING count(*) >= 2
"""

_BACKFILLED = f"""
(SELECT b.*, b.appname AS appname_logged,
        CASE WHEN b.appname IS NOT NULL AND b.appname <> '' THEN b.appname
             ELSE coalesce(d.appname, '不明确') END AS filled
 FROM bid_log b LEFT JOIN {_APP_DICT} d ON b.appid = d.appid)"""

APP_NAME_BACKFILL = f"SELECT sessionid, appid, appname_logged, filled AS appname FROM {_BACKFILLED}"

APP_KPIS = f"""
SELECT filled AS appname, {_SQL_RULE_METRICS}
FROM {_BACKFILLED} WHERE appid IS NOT NULL AND appid <> '' GROUP BY filled
"""


def _funnel(rules: str) -> str:
    valid = "requestmode = 1 AND processnode >= 2" if rules == "sql" else "false"
    adv = "requestmode = 1 AND processnode = 3" if rules == "sql" else "false"
    return f"""
SELECT filled AS appname,
  CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS BIGINT) AS OriginalRequest,
  CAST(count(*) FILTER (WHERE {valid}) AS BIGINT) AS ValidRequest,
  CAST(count(*) FILTER (WHERE {adv}) AS BIGINT) AS AdvertisingRequest
FROM (SELECT l.*, CASE WHEN l.appname IS NOT NULL AND l.appname <> '' THEN l.appname
                       ELSE coalesce(d.appname, '不明确') END AS filled
      FROM {_PARSED_LINES} l LEFT JOIN {_APP_DICT} d ON l.appid = d.appid
      WHERE l.appid <> '')
GROUP BY filled
"""


APP_REQUEST_FUNNEL = _funnel("first_match")
APP_REQUEST_FUNNEL_SQL = _funnel("sql")

APP_DICT_COVERAGE = f"""
SELECT appid, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE appname IS NOT NULL AND appname <> '') AS BIGINT) AS n_named
FROM bid_log
WHERE appid IS NOT NULL AND appid <> '' AND appid NOT IN (SELECT appid FROM {_APP_DICT})
GROUP BY appid
"""

_RAW_REGIONS = """
(SELECT f[25] AS provincename, f[26] AS cityname
 FROM (SELECT string_split(value, ',') AS f FROM bid_log_lines) WHERE len(f) >= 85)"""

RAW_PROVINCE_CITY_COUNTS = f"""
SELECT provincename, cityname, CAST(count(*) AS BIGINT) AS pccount FROM {_RAW_REGIONS} GROUP BY 1, 2
"""
RAW_PROVINCE_COUNTS = f"SELECT provincename, CAST(count(*) AS BIGINT) AS n FROM {_RAW_REGIONS} GROUP BY 1"
DISTINCT_PROVINCE_COUNT = f"SELECT CAST(count(DISTINCT provincename) AS BIGINT) AS n FROM {_RAW_REGIONS}"

TYPED_PROVINCE_CITY_COUNTS = """
SELECT provincename, cityname, CAST(count(*) AS BIGINT) AS pccount FROM bid_log GROUP BY 1, 2
"""

PROVINCE_CITY_COUNTS_READBACK = """
WITH top AS (
  SELECT provincename FROM bid_log WHERE provincename IS NOT NULL AND provincename <> ''
  GROUP BY provincename ORDER BY count(*) DESC, provincename LIMIT 1)
SELECT provincename, coalesce(cityname, '') AS cityname, CAST(count(*) AS BIGINT) AS pccount
FROM bid_log WHERE provincename = (SELECT provincename FROM top)
GROUP BY provincename, cityname
"""

RUNNING_REGION_KPIS_STREAM = f"""
SELECT provincename, cityname, {_SQL_RULE_METRICS} FROM {_PARSED_LINES} GROUP BY provincename, cityname
"""

# ------------------------------------------------------------------ raw-line quality

BID_LOG_CLEAN_LINES = """
SELECT log_file, line_no, value FROM bid_log_lines
WHERE regexp_replace(value, ',+$', '') <> '' AND len(string_split(regexp_replace(value, ',+$', ''), ',')) >= 85
"""

BID_LOG_DUPLICATE_LINES = """
SELECT value, CAST(count(*) AS BIGINT) AS copies,
       arg_min(log_file, (log_file, line_no)) AS first_file, arg_min(line_no, (log_file, line_no)) AS first_line_no
FROM bid_log_lines WHERE value <> '' GROUP BY value HAVING count(*) >= 2
"""

_FILE_DAY = "TRY_CAST(strptime(regexp_extract(l.log_file, '^adx_([0-9]{8})_', 1), '%Y%m%d') AS DATE)"
_REQUEST_DAY = (
    "CASE WHEN regexp_matches(f[12], '^[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(substr(f[12], 1, 10) AS DATE) END"
)

BID_LOG_LATE_LINES = f"""
SELECT log_file, line_no, requestdate, CAST(date_diff('day', req_day, file_day) AS INTEGER) AS days_late
FROM (SELECT log_file, line_no, f[12] AS requestdate, {_REQUEST_DAY} AS req_day,
             TRY_CAST(strptime(regexp_extract(log_file, '^adx_([0-9]{{8}})_', 1), '%Y%m%d') AS DATE) AS file_day
      FROM (SELECT log_file, line_no, string_split(value, ',') AS f FROM bid_log_lines) WHERE len(f) >= 85)
WHERE req_day < file_day
"""

_NUMERIC = numeric_fields()


def _numeric_entries(skip: tuple[str, ...] = ()) -> str:
    rows = ", ".join(
        f"({pos}, '{name}', '{kind}')" for pos, name, kind in _NUMERIC if name not in skip
    )
    return f"(VALUES {rows}) AS nf(pos, name, kind)"


def _parses(raw: str) -> str:
    return f"(CASE WHEN nf.kind = 'int' THEN {_INT_OK.format(f=raw)} ELSE {_DOUBLE_OK.format(f=raw)} END)"


NUMERIC_FIELD_COERCE = f"""
SELECT log_file, line_no, nf.name AS field_name, nf.kind AS field_type, f[nf.pos + 1] AS raw
FROM (SELECT log_file, line_no, string_split(value, ',') AS f FROM bid_log_lines) l, {_numeric_entries()}
WHERE len(f) >= 85 AND NOT coalesce({_parses('f[nf.pos + 1]')}, false)
"""

BID_LOG_STRICT_REJECTS = f"""
SELECT log_file, line_no, CAST(nf.pos AS INTEGER) AS field_pos, nf.name AS field_name, f[nf.pos + 1] AS bad_value
FROM (SELECT log_file, line_no, string_split(value, ',') AS f FROM ({BID_LOG_CLEAN_LINES})) l,
     {_numeric_entries(("pw", "ph"))}
WHERE NOT coalesce({_parses('f[nf.pos + 1]')}, false)
"""

BID_LOG_LOAD_QUALITY = f"""
WITH lines AS (
  SELECT log_file, line_no, value, string_split(value, ',') AS f,
         regexp_replace(value, ',+$', '') AS stripped
  FROM bid_log_lines),
coerced AS (
  SELECT DISTINCT log_file, line_no
  FROM lines, {_numeric_entries()}
  WHERE len(f) >= 85 AND f[nf.pos + 1] <> '' AND NOT coalesce({_parses('f[nf.pos + 1]')}, false))
SELECT l.log_file,
  CAST(count(*) AS BIGINT) AS n_lines,
  CAST(count(*) FILTER (WHERE value = '') AS BIGINT) AS n_blank,
  CAST(count(*) FILTER (WHERE value <> '' AND len(f) < 85) AS BIGINT) AS n_short,
  CAST(count(*) FILTER (WHERE len(f) >= 85) AS BIGINT) AS n_kept,
  CAST(count(*) FILTER (WHERE len(f) >= 85 AND stripped <> '' AND len(string_split(stripped, ',')) >= 85)
       AS BIGINT) AS n_kept_clean,
  CAST(count(*) FILTER (WHERE len(f) >= 85 AND c.line_no IS NOT NULL) AS BIGINT) AS n_coerced,
  CAST(count(*) FILTER (WHERE len(f) >= 85 AND {_REQUEST_DAY} < {_FILE_DAY}) AS BIGINT) AS n_late
FROM lines l LEFT JOIN coerced c ON l.log_file = c.log_file AND l.line_no = c.line_no
GROUP BY l.log_file
"""

# ------------------------------------------------------------------ IP geolocation

IP_RULES_LOAD = f"SELECT line_no, start_num, end_num, province, city FROM {_RULES}"

ACCESS_LOG_IP_NUMBERS = f"SELECT log_file, line_no, ip, ip_num FROM {_HITS}"

IP_RANGE_JOIN = f"""
SELECT h.log_file, h.line_no, h.ip_num, r.line_no AS rule_line_no, r.province, r.city
FROM {_HITS} h JOIN {_RULES} r ON h.ip_num BETWEEN r.start_num AND r.end_num
"""

IP_RANGE_LOOKUP = f"SELECT log_file, line_no, ip_num, province FROM {_LOOKUP}"

IP_PROVINCE_HITS_LOOKUP = f"SELECT province, CAST(count(*) AS BIGINT) AS pro_num FROM {_LOOKUP} GROUP BY province"

IP_PROVINCE_HITS_JOIN = f"""
SELECT province, CAST(count(*) AS BIGINT) AS n FROM ({IP_RANGE_JOIN}) GROUP BY province
ORDER BY n DESC, province
"""

IP_CITY_HITS = f"SELECT province, city, CAST(count(*) AS BIGINT) AS n FROM ({IP_RANGE_JOIN}) GROUP BY 1, 2"

IP_PROVINCE_HITS_DAILY = f"""
SELECT h.day, r.province, CAST(count(*) AS BIGINT) AS n
FROM {_HITS} h JOIN {_RULES} r ON h.ip_num BETWEEN r.start_num AND r.end_num GROUP BY 1, 2
"""

IP_UNMATCHED_HITS = f"SELECT log_file, line_no, ip, ip_num FROM {_LOOKUP} WHERE rule_line_no IS NULL"

IP_RULES_OVERLAP_CHECK = f"""
SELECT a.line_no AS rule_a, b.line_no AS rule_b,
       greatest(a.start_num, b.start_num) AS overlap_start, least(a.end_num, b.end_num) AS overlap_end
FROM {_RULES} a JOIN {_RULES} b
  ON a.line_no < b.line_no AND a.start_num <= b.end_num AND b.start_num <= a.end_num
 AND a.start_num <= a.end_num AND b.start_num <= b.end_num
"""

TOP_CITY_PER_PROVINCE = f"""
SELECT province, city, n FROM (
  SELECT province, city, n, row_number() OVER (PARTITION BY province ORDER BY n DESC, city) AS rk
  FROM (SELECT province, city, CAST(count(*) AS BIGINT) AS n FROM {_RULES} GROUP BY 1, 2))
WHERE rk = 1
"""

IP_DISTINCT_ADDRESSES_PER_PROVINCE = f"""
SELECT province, CAST(count(*) AS BIGINT) AS hits, CAST(count(DISTINCT ip_num) AS BIGINT) AS addresses
FROM {_LOOKUP} GROUP BY province
"""

TOP_CLIENT_ADDRESSES = f"""
SELECT CAST(rank AS INTEGER) AS rank, ip_num, hits, province FROM (
  SELECT ip_num, count(*) AS hits, any_value(province) AS province,
         row_number() OVER (ORDER BY count(*) DESC, ip_num) AS rank
  FROM {_LOOKUP} GROUP BY ip_num)
WHERE rank <= 10
"""

RUNNING_PROVINCE_HITS_STREAM = f"SELECT province, CAST(count(*) AS BIGINT) AS n FROM ({IP_RANGE_JOIN}) GROUP BY 1"

# ------------------------------------------------------------------ tokens, URLs, keys

_TOKENS = f"(SELECT line_no, {_trimmed_tokens('value', ',')} AS toks FROM region_token_lines)"

EXPLODE_TOKENS = f"""
SELECT line_no, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token
FROM (SELECT line_no, toks, generate_subscripts(toks, 1) AS i FROM {_TOKENS})
"""

REGION_TOKEN_COUNTS = f"""
SELECT token, CAST(count(*) AS BIGINT) AS n FROM ({EXPLODE_TOKENS}) GROUP BY token ORDER BY token DESC
"""

APPROX_TOP_TOKENS = f"""
SELECT token, n FROM ({REGION_TOKEN_COUNTS})
WHERE n >= 0.01 * (SELECT count(*) FROM ({EXPLODE_TOKENS}))
"""

_URL_DIMS = """
(SELECT line_no, split_part(string_split(value, '/')[3], '.', 1) AS subject, string_split(value, '/')[4] AS teacher,
        string_split(value, '/')[3] AS host
 FROM teacher_visit_lines)"""

URL_DIMENSIONS = f"""
SELECT line_no, CASE WHEN host IS NULL THEN NULL ELSE subject END AS subject, teacher FROM {_URL_DIMS}
"""

TEACHER_TOP3_PER_SUBJECT = f"""
SELECT subject, teacher, n, CAST(rk AS INTEGER) AS rank FROM (
  SELECT subject, teacher, n, row_number() OVER (PARTITION BY subject ORDER BY n DESC, teacher) AS rk
  FROM (SELECT subject, teacher, CAST(count(*) AS BIGINT) AS n FROM ({URL_DIMENSIONS}) GROUP BY 1, 2))
WHERE rk <= 3
"""

TEACHER_TOP3_OVERALL = f"""
SELECT teacher, n, CAST(rk AS INTEGER) AS rank FROM (
  SELECT teacher, n, row_number() OVER (ORDER BY n DESC, teacher) AS rk
  FROM (SELECT teacher, CAST(count(*) AS BIGINT) AS n FROM ({URL_DIMENSIONS}) GROUP BY 1))
WHERE rk <= 3
"""

SKEWED_KEY_COUNTS = """
SELECT split_part(value, chr(9), 1) AS id, CAST(count(*) AS BIGINT) AS n FROM keyed_event_lines GROUP BY 1
"""

JSON_CORRUPT_LINES = """
SELECT line_no, value FROM profile_json_lines
WHERE NOT coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END, false)
"""

# ------------------------------------------------------------------ streams


def _word_counts(table: str, key: str) -> str:
    words = _trimmed_tokens("value", " ")
    return f"""
SELECT {key}, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT {key}, unnest({words}) AS word FROM {table} WHERE value IS NOT NULL)
GROUP BY ALL
"""


BATCH_WORD_COUNTS = _word_counts("word_stream_lines", "batch_id")

RUNNING_WORD_COUNTS = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest({_trimmed_tokens('value', ' ')}) AS word FROM word_stream_lines)
GROUP BY word
"""

TOPIC_BATCH_WORD_COUNTS = _word_counts(
    "(SELECT make_timestamp(CAST(floor(epoch_us(timestamp) / 5000000) * 5000000 AS BIGINT)) AS batch_start, value "
    "FROM topic_records)",
    "batch_start",
)

JSON_FIELD_INVENTORY = """
WITH objects AS (
  SELECT value FROM profile_json_lines
  WHERE coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END, false)),
members AS (
  SELECT k, json_type(value, '$."' || replace(k, '"', '\\"') || '"') AS t
  FROM (SELECT value, unnest(json_keys(value)) AS k FROM objects)),
kinds AS (
  SELECT k, t, CASE WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'number'
                    WHEN t = 'VARCHAR' THEN 'string' WHEN t = 'BOOLEAN' THEN 'boolean'
                    WHEN t = 'ARRAY' THEN 'array' WHEN t = 'OBJECT' THEN 'object' END AS kind
  FROM members)
SELECT k AS field, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE t = 'NULL') AS BIGINT) AS n_null,
       list_sort(list_distinct(list(kind) FILTER (WHERE kind IS NOT NULL))) AS kinds
FROM kinds GROUP BY k
"""

REGION_KPIS_FROM_LINES = RUNNING_REGION_KPIS_STREAM

# What the default statement of the SQL-over-views job computes.
SQL_OVER_VIEWS = f"""
SELECT r.province, CAST(count(*) AS BIGINT) AS hits, CAST(count(DISTINCT h.ip_num) AS BIGINT) AS addresses,
       (SELECT CAST(count(*) AS BIGINT) FROM bid_log b WHERE b.provincename = r.province) AS ad_requests
FROM {_HITS} h JOIN {_RULES} r ON h.ip_num BETWEEN r.start_num AND r.end_num
GROUP BY r.province
"""


def _typed_field_sql(pos: int, name: str) -> str:
    kind = field_type(pos)
    f = _field(pos)
    if kind == "int":
        return f"{_int_value(f)} AS {name}"
    if kind == "double":
        return f"{_double_value(f)} AS {name}"
    return f"{f} AS {name}"


# The lenient parse of every kept raw line into the 85 typed fields.
BID_LOG_TO_PARQUET = f"""
SELECT {', '.join(_typed_field_sql(pos, name) for pos, name in enumerate(AD_LOG_FIELD_NAMES))}
FROM (SELECT string_split(value, ',') AS f FROM bid_log_lines) WHERE len(f) >= 85
"""

# The strict load of cleaned lines, which leaves the screen size as text.
BID_LOG_STRICT_LOAD = f"""
SELECT {', '.join(f"{_field(pos)} AS {name}" if name in STRICT_UNCHECKED else _typed_field_sql(pos, name)
                  for pos, name in enumerate(AD_LOG_FIELD_NAMES))}
FROM (SELECT string_split(value, ',') AS f FROM cleaned_bid_lines)
"""

APP_KPIS_DAILY = f"""
SELECT substr(requestdate, 1, 10) AS day, filled AS appname, {_SQL_RULE_METRICS}
FROM {_BACKFILLED} WHERE appid IS NOT NULL AND appid <> '' GROUP BY 1, 2
"""

APP_NAME_BACKFILL_HOT_LOG = f"""
SELECT event_id, l.appid, l.appname AS appname_logged,
  CASE WHEN l.appname <> '' THEN l.appname ELSE coalesce(d.appname, '不明确') END AS appname
FROM hot_app_log l LEFT JOIN ({APP_DICT_LOAD}) d ON l.appid = d.appid
"""

ACCESS_LOG_VISITS = f"""
WITH h AS (
  SELECT ip_num, split_part(value, '|', 1) AS t, split_part(value, '|', 4) AS page,
    try_strptime(split_part(value, '|', 1), '%Y-%m-%d %H:%M:%S') AS ts
  FROM access_log_lines JOIN ({ACCESS_LOG_IP_NUMBERS}) USING (log_file, line_no)
), s AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY ip_num ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
  FROM h WHERE ts IS NOT NULL
), v AS (SELECT *, sum(new) OVER (PARTITION BY ip_num ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM s)
SELECT ip_num, min(t) AS visit_start, max(t) AS visit_end, count(*) AS hits, count(DISTINCT page) AS pages
FROM v GROUP BY ip_num, visit
"""

# Hits with a valid time, each with the visit it belongs to.
_TIMED_HITS = f"""
  SELECT log_file, line_no, ip_num, split_part(value, '|', 1) AS t, split_part(value, '|', 4) AS page,
    try_strptime(split_part(value, '|', 1), '%Y-%m-%d %H:%M:%S') AS ts
  FROM access_log_lines JOIN ({ACCESS_LOG_IP_NUMBERS}) USING (log_file, line_no)
"""

CLIENT_RETENTION = f"""
WITH d AS (SELECT DISTINCT ip_num, CAST(ts AS DATE) AS day FROM ({_TIMED_HITS}) WHERE ts IS NOT NULL),
f AS (SELECT ip_num, min(day) AS first_day FROM d GROUP BY ip_num),
c AS (SELECT first_day, count(*) AS cohort_size FROM f GROUP BY first_day)
SELECT CAST(first_day AS VARCHAR) AS first_day, CAST(day - first_day AS INTEGER) AS days_later, cohort_size, count(*) AS clients
FROM d JOIN f USING (ip_num) JOIN c USING (first_day) GROUP BY ALL
"""

# Moves between pages; the scores themselves need rounds of their own.
PAGE_MOVES = f"""
WITH h AS (SELECT *, lag(page) OVER w AS before, lag(ts) OVER w AS before_ts FROM ({_TIMED_HITS}) WHERE ts IS NOT NULL
           WINDOW w AS (PARTITION BY ip_num ORDER BY ts, log_file, line_no))
SELECT before AS source, page AS target, count(*) AS n FROM h
WHERE before <> page AND ts - before_ts <= INTERVAL 30 MINUTE GROUP BY ALL
"""

ORDERED_AD_FUNNEL = """
WITH e AS (SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (
  SELECT event_id, user_id, ts AS view_at, (
    SELECT min(c.ts) FROM e c WHERE c.user_id = v.user_id AND c.event_type = 'click' AND c.ts > v.ts
      AND c.ts <= v.ts + INTERVAL 24 HOUR) AS click_at
  FROM e v WHERE event_type = 'view'
)
SELECT *, (SELECT min(p.ts) FROM e p WHERE p.user_id = v.user_id AND p.event_type = 'purchase' AND p.ts > v.click_at
             AND p.ts <= v.view_at + INTERVAL 24 HOUR) AS purchase_at
FROM v
"""

PURCHASE_LAST_CLICK = """
WITH p AS (SELECT *, row_number() OVER () AS n FROM events WHERE event_type = 'purchase'),
c AS (
  SELECT p.n, c.event_id, c.ts, c.props, row_number() OVER (
    PARTITION BY p.n ORDER BY c.ts DESC, c.event_id DESC, c.props DESC NULLS LAST) AS place
  FROM p JOIN events c ON c.user_id = p.user_id AND c.event_type = 'click' AND c.ts < p.ts
)
SELECT p.event_id, p.user_id, p.ts AS purchase_at, p.value, c.event_id AS click_id, c.ts AS click_at, c.props AS click_props
FROM p LEFT JOIN c ON p.n = c.n AND c.place = 1
"""

# Exact counts, of which the job returns estimates.
AUDIENCE_OVERLAP = """
WITH u AS (SELECT DISTINCT props AS app, user_id FROM events WHERE props IS NOT NULL AND user_id IS NOT NULL),
n AS (SELECT app, count(*) AS n FROM u GROUP BY app),
s AS (SELECT a.app AS app_a, b.app AS app_b, count(*) AS shared FROM u a JOIN u b USING (user_id) WHERE a.app < b.app GROUP BY ALL)
SELECT a.app AS app_a, b.app AS app_b, coalesce(shared, 0) AS shared_devices, a.n - coalesce(shared, 0) AS only_a,
  b.n - coalesce(shared, 0) AS only_b
FROM n a JOIN n b ON a.app < b.app LEFT JOIN s ON s.app_a = a.app AND s.app_b = b.app
"""

DEVICE_SPEND_CURVE = """
WITH d AS (
  SELECT uuid, round(sum(winprice / 1000), 6) AS Expense FROM bid_log
  WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND uuid <> '' AND winprice > 0 AND isfinite(winprice) GROUP BY uuid
)
SELECT uuid, Expense, row_number() OVER w AS spend_rank, sum(Expense) OVER w / sum(Expense) OVER () AS spend_share
FROM d WINDOW w AS (ORDER BY Expense DESC, uuid ROWS UNBOUNDED PRECEDING)
"""

AD_METRICS_CUBE = f"""
SELECT CAST(grouping(day, provincename, appid) AS INTEGER) AS level, day, provincename, appid, {_SQL_RULE_METRICS}
FROM (SELECT *, substr(requestdate, 1, 10) AS day FROM bid_log) GROUP BY CUBE (day, provincename, appid)
"""

VIEW_CLICK_MATCHES = """
SELECT v.event_id AS view_id, c.event_id AS click_id, v.user_id, v.ts AS view_at, c.ts AS click_at
FROM events v JOIN events c ON v.user_id = c.user_id AND c.ts BETWEEN v.ts AND v.ts + INTERVAL 24 HOUR
WHERE v.event_type = 'view' AND c.event_type = 'click'
"""

USER_INACTIVITY_ALERTS = """
WITH e AS (SELECT DISTINCT user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
n AS (SELECT *, coalesce(lead(ts) OVER (PARTITION BY user_id ORDER BY ts), (SELECT max(ts) FROM e)) AS next FROM e)
SELECT user_id, ts AS last_seen FROM n WHERE next - ts > INTERVAL 48 HOUR
"""


def _restated(name: str) -> str:
    return f"coalesce(p.{name}, 0) AS {name}_published, a.{name} AS {name}_final"


_DATED_LINES = _parsed_lines_select(f", {_REQUEST_DAY} AS day, coalesce({_REQUEST_DAY} < {_FILE_DAY}, false) AS late")
_RESTATED_KEYS = "CAST(day AS VARCHAR) AS day, provincename, cityname"

REGION_REPORT_RESTATEMENT = f"""
WITH a AS (SELECT {_RESTATED_KEYS}, count(*) FILTER (WHERE late) AS late_lines, {_SQL_RULE_METRICS}
           FROM {_DATED_LINES} WHERE day IS NOT NULL GROUP BY ALL),
p AS (SELECT {_RESTATED_KEYS}, {_SQL_RULE_METRICS} FROM {_DATED_LINES} WHERE day IS NOT NULL AND NOT late GROUP BY ALL)
SELECT a.day, a.provincename, a.cityname, a.late_lines, {", ".join(map(_restated, ALL_METRICS))}
FROM a LEFT JOIN p USING (day, provincename, cityname) WHERE a.late_lines > 0
"""
