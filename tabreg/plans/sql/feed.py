"""Reference SQL (DuckDB) for the raw-feed jobs: parsing, quarantine, file checks, current tables.

Fields are extracted rather than split: a field is a run of double-quoted
sections and characters other than comma and quote, followed by a comma (one is
appended to every line).  That is the same rule as splitting at commas outside
quotes, written without look-ahead.
"""

from __future__ import annotations

CATEGORIES = ("companyId", "jobType", "degree", "major", "industry")
POSTING_COLUMNS = ("jobId", *CATEGORIES, "yearsExperience", "milesFromMetropolis")
REQUIRED = ("jobId", "jobType", "degree", "major", "industry")

_BOM = "chr(65279)"
_MARK = "chr(57344)"
_FIELD = """'((?:"[^"]*"|[^,"])*),'"""


def _named(name: str) -> str:
    return f"CASE WHEN list_position(columns, '{name}') > 0 THEN fields[list_position(columns, '{name}')] END"


def _unquote(f: str) -> str:
    value = f"CASE WHEN {f} = '\"\"' THEN '' ELSE replace(replace(replace({f}, '\"\"', {_MARK}), '\"', ''), {_MARK}, '\"') END"
    return f"nullif({value}, '')"


def _integer(expr: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS {sql_type}) END"


PARSE_CTES = f"""files AS (
  SELECT file_name,
    regexp_extract(file_name, '^(train_features|train_salaries|test_features)_', 1) AS kind,
    CAST(regexp_extract(file_name, '_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})_', 1) AS DATE) AS drop_date,
    CAST(count(DISTINCT landed_at) AS INTEGER) AS deliveries, min(landed_at) AS first_landed_at
  FROM feed_lines GROUP BY file_name
), headers AS (
  SELECT l.file_name, f.kind, f.drop_date, f.first_landed_at, starts_with(l.line, {_BOM}) AS has_bom,
    string_split(regexp_replace(regexp_replace(l.line, '^' || {_BOM}, ''), '\\r$', ''), ',') AS columns
  FROM feed_lines AS l JOIN files AS f ON l.file_name = f.file_name AND l.landed_at = f.first_landed_at
  WHERE l.line_no = 1
), texts AS (
  SELECT l.line_id, l.file_name, l.line_no, l.line, h.kind, h.drop_date, h.columns,
    regexp_replace(l.line, '\\r$', '') AS text
  FROM feed_lines AS l JOIN headers AS h ON l.file_name = h.file_name AND l.landed_at = h.first_landed_at
  WHERE l.line_no > 1
), fielded AS (
  SELECT *, (length(text) - length(replace(text, '"', ''))) % 2 = 0 AS quotes_ok,
    list_transform(regexp_extract_all(text || ',', {_FIELD}, 1), lambda f: {_unquote('f')}) AS fields
  FROM texts WHERE text <> ''
), named AS (
  SELECT *, {', '.join(f'{_named(c)} AS v_{c}' for c in (*POSTING_COLUMNS, 'salary'))} FROM fielded
), typed AS (
  SELECT *, {_integer('v_yearsExperience', 'INTEGER')} AS years, {_integer('v_milesFromMetropolis', 'INTEGER')} AS miles,
    {_integer('v_salary', 'BIGINT')} AS salary_value
  FROM named
), parsed AS (
  SELECT *, CASE
      WHEN NOT quotes_ok THEN 'bad_quotes'
      WHEN len(fields) <> len(columns) THEN 'field_count'
      WHEN kind = 'train_salaries' AND salary_value IS NULL THEN 'bad_number'
      WHEN kind <> 'train_salaries' AND (years IS NULL OR miles IS NULL) THEN 'bad_number'
      WHEN kind = 'train_salaries' AND v_jobId IS NULL THEN 'missing_required'
      WHEN kind <> 'train_salaries' AND ({' OR '.join(f'v_{c} IS NULL' for c in REQUIRED)}) THEN 'missing_required'
    END AS reason
  FROM typed
), postings AS (
  SELECT line_id, file_name, kind, drop_date, v_jobId AS jobId, {', '.join(f'v_{c} AS {c}' for c in CATEGORIES)},
    years AS yearsExperience, miles AS milesFromMetropolis
  FROM parsed WHERE reason IS NULL AND kind IN ('train_features', 'test_features')
), salaries AS (
  SELECT line_id, file_name, drop_date, v_jobId AS jobId, salary_value AS salary
  FROM parsed WHERE reason IS NULL AND kind = 'train_salaries'
)"""


def _current(source: str, where: str, columns: str) -> str:
    return f"""current AS (
  SELECT {columns}, drop_date, line_id AS source_line_id,
    row_number() OVER (PARTITION BY jobId ORDER BY drop_date DESC, line_id DESC) AS newest
  FROM {source} WHERE jobId IS NOT NULL {where}
)"""


_POSTING_VALUES = ", ".join(POSTING_COLUMNS)
_CURRENT_POSTINGS = _current("postings", "AND kind = 'train_features'", _POSTING_VALUES)
_CURRENT_OPEN = _current("postings", "AND kind = 'test_features'", _POSTING_VALUES)
_CURRENT_LABELS = _current("salaries", "", "jobId, salary")

FEED_INGEST_SQL = f"WITH {PARSE_CTES}\nSELECT * FROM postings"
CSV_TYPED_SCAN_SQL = f"WITH {PARSE_CTES}\nSELECT * FROM salaries"
FEED_BAD_LINES_SQL = f"WITH {PARSE_CTES}\nSELECT line_id, file_name, line_no, line, reason FROM parsed WHERE reason IS NOT NULL"

FEED_HEADER_CHECK_SQL = f"""WITH {PARSE_CTES}, expected AS (
  SELECT 'train_features' AS kind, {list(POSTING_COLUMNS)} AS names
  UNION ALL SELECT 'test_features', {list(POSTING_COLUMNS)}
  UNION ALL SELECT 'train_salaries', ['jobId', 'salary']
)
SELECT h.file_name, h.kind, h.has_bom, h.columns,
  coalesce(list_sort(h.columns) = list_sort(e.names), FALSE) AS same_names,
  coalesce(h.columns = e.names, FALSE) AS declared_order
FROM headers AS h LEFT JOIN expected AS e ON h.kind = e.kind"""

FEED_FILE_SUMMARY_SQL = f"""WITH {PARSE_CTES}, counts AS (
  SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE reason IS NULL) AS good_lines,
    count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines
  FROM parsed GROUP BY file_name
)
SELECT f.file_name, f.kind, f.drop_date, f.deliveries, timezone('UTC', f.first_landed_at) AS first_landed_at,
  (epoch_us(f.first_landed_at) - epoch_us(CAST(f.drop_date AS TIMESTAMP))) / 3600000000.0 AS hours_late,
  CAST(coalesce(c.data_lines, 0) AS BIGINT) AS data_lines, CAST(coalesce(c.good_lines, 0) AS BIGINT) AS good_lines,
  CAST(coalesce(c.bad_lines, 0) AS BIGINT) AS bad_lines
FROM files AS f LEFT JOIN counts AS c ON f.file_name = c.file_name"""

CURRENT_POSTINGS_UPSERT_SQL = (
    f"WITH {PARSE_CTES}, {_CURRENT_POSTINGS}\nSELECT {_POSTING_VALUES}, drop_date, source_line_id FROM current WHERE newest = 1"
)
CURRENT_OPEN_POSTINGS_SQL = (
    f"WITH {PARSE_CTES}, {_CURRENT_OPEN}\nSELECT {_POSTING_VALUES}, drop_date, source_line_id FROM current WHERE newest = 1"
)
CURRENT_LABELS_UPSERT_SQL = (
    f"WITH {PARSE_CTES}, {_CURRENT_LABELS}\nSELECT jobId, salary, drop_date, source_line_id FROM current WHERE newest = 1"
)


def _norm(expr: str) -> str:
    return f"regexp_replace(lower({expr}), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


FEED_TRAINING_TABLE_SQL = f"""WITH {PARSE_CTES}, {_CURRENT_POSTINGS.replace('current AS', 'current_postings AS')},
{_CURRENT_LABELS.replace('current AS', 'current_labels AS')}
SELECT {', '.join(f'{_norm("p." + c)} AS {c}' for c in ('jobId', *CATEGORIES))},
  CAST(p.yearsExperience AS DOUBLE) AS yearsExperience, CAST(p.milesFromMetropolis AS DOUBLE) AS milesFromMetropolis,
  CAST(l.salary AS DOUBLE) AS label
FROM current_postings AS p JOIN current_labels AS l ON p.jobId = l.jobId
WHERE p.newest = 1 AND l.newest = 1 AND l.salary > 0"""

POSTING_HISTORY_SQL = f"""WITH {PARSE_CTES}, observed AS (
  SELECT {_POSTING_VALUES}, drop_date FROM postings WHERE kind = 'train_features'
  QUALIFY row_number() OVER (PARTITION BY jobId, drop_date ORDER BY line_id DESC) = 1
), states AS (
  SELECT *, row({', '.join(POSTING_COLUMNS[1:])}) AS state FROM observed
), changes AS (
  SELECT * FROM states
  WINDOW dates AS (PARTITION BY jobId ORDER BY drop_date)
  QUALIFY row_number() OVER dates = 1 OR state IS DISTINCT FROM lag(state) OVER dates
)
SELECT {_POSTING_VALUES}, drop_date AS valid_from, lead(drop_date) OVER (PARTITION BY jobId ORDER BY drop_date) AS valid_to FROM changes"""

PAY_INDEX_SQL = f"""WITH {PARSE_CTES}, {_CURRENT_POSTINGS.replace('current AS', 'current_postings AS')},
{_CURRENT_LABELS.replace('current AS', 'current_labels AS')}, weeks AS (
  SELECT jobId, CAST(date_trunc('week', min(drop_date)) AS DATE) AS week_start FROM postings WHERE kind = 'train_features' GROUP BY jobId
), training AS (
  SELECT w.week_start, CAST(l.salary AS DOUBLE) AS label,
    avg(l.salary) OVER (PARTITION BY {_norm('p.jobType')}, {_norm('p.industry')}) AS expected
  FROM current_postings AS p JOIN current_labels AS l ON p.jobId = l.jobId JOIN weeks AS w ON p.jobId = w.jobId
  WHERE p.newest = 1 AND l.newest = 1 AND l.salary > 0
)
SELECT week_start, count(*) AS rows, avg(label) AS mean_label, 100 * sum(label) / sum(expected) AS pay_index FROM training GROUP BY week_start"""

# Job name to reference SQL for the raw-feed jobs.
FEED_STATEMENTS = {
    "feed_ingest": FEED_INGEST_SQL,
    "csv_typed_scan": CSV_TYPED_SCAN_SQL,
    "feed_bad_lines": FEED_BAD_LINES_SQL,
    "feed_header_check": FEED_HEADER_CHECK_SQL,
    "feed_file_summary": FEED_FILE_SUMMARY_SQL,
    "current_postings_upsert": CURRENT_POSTINGS_UPSERT_SQL,
    "current_labels_upsert": CURRENT_LABELS_UPSERT_SQL,
    "current_open_postings": CURRENT_OPEN_POSTINGS_SQL,
    "feed_training_table": FEED_TRAINING_TABLE_SQL,
    "posting_history": POSTING_HISTORY_SQL,
}
