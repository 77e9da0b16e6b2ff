"""Reference SQL (DuckDB) for the model jobs: vocabularies, weights, search, scores, metrics.

The weights solve the penalised least-squares objective by cyclic coordinate
descent in a recursive CTE over the feature moments:

    z_j = c_j - G_j . w + G_jj w_j
    w_j = sign(z_j) max(|z_j| - lambda alpha s_j, 0) / (G_jj + lambda (1 - alpha) s_j^2 / s_y)

with G and c the population covariances (raw second moments without an
intercept), s the population standard deviations, and b = mean(y) - w . mean(x)
(0 without an intercept).  The statements are built from the templates below;
each constant states what one job returns.
"""

from __future__ import annotations

CATEGORIES = ("companyId", "jobType", "degree", "major", "industry")
NUMBERS = ("yearsExperience", "milesFromMetropolis")
FEATURES = (*(f"{c}Vec" for c in CATEGORIES), *NUMBERS)
WIDTH = len(FEATURES)
# Coordinate-descent sweeps over the seven weights.
SWEEPS = 400


def _norm(expr: str) -> str:
    return f"regexp_replace(lower({expr}), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _bucket(expr: str, seed: int) -> str:
    return f"(('0x' || substr(md5('{seed}:' || {expr}), 1, 8))::BIGINT % 100)"


_REQUIRED = "p.jobId IS NOT NULL AND p.jobType IS NOT NULL AND p.degree IS NOT NULL AND p.major IS NOT NULL AND p.industry IS NOT NULL"

SPLIT_CTE = f"""labelled AS (
  SELECT {_norm('p.jobId')} AS jobId, {', '.join(f"{_norm('p.' + c)} AS {c}" for c in CATEGORIES)},
         CAST(p.yearsExperience AS DOUBLE) AS yearsExperience,
         CAST(p.milesFromMetropolis AS DOUBLE) AS milesFromMetropolis,
         CAST(s.salary AS DOUBLE) AS label
  FROM job_postings AS p JOIN posting_salaries AS s ON p.jobId = s.jobId
  WHERE {_REQUIRED} AND s.salary > 0
), split AS (
  SELECT *,
    CASE WHEN {_bucket('jobId', 1990)} < 90 THEN 'training' ELSE 'holdout' END AS side,
    CASE WHEN {_bucket('jobId', 1990)} < 90 THEN
      CASE WHEN {_bucket('jobId', 1991)} < 75 THEN 'fit' ELSE 'validation' END END AS fit_side
  FROM labelled
)"""

SCORING_CTE = f"""scoring AS (
  SELECT p.* FROM open_postings AS p WHERE {_REQUIRED}
)"""


def vocab_cte(name: str, source: str) -> str:
    """``name``: (column, value, rows, rank); ``name``_size: (column, size) for all five columns."""
    stacked = " UNION ALL ".join(f"SELECT '{c}' AS \"column\", {c} AS value FROM {source}" for c in CATEGORIES)
    sizes = " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", (SELECT count(*) FROM {name} WHERE \"column\" = '{c}') AS size" for c in CATEGORIES
    )
    return f"""{name} AS (
  SELECT "column", value, rows,
         CAST(row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value ASC) - 1 AS INTEGER) AS rank
  FROM (SELECT "column", value, CAST(count(*) AS BIGINT) AS rows FROM ({stacked}) WHERE value IS NOT NULL GROUP BY ALL)
), {name}_size AS ({sizes})"""


def encode_cte(name: str, source: str, vocab: str, keep: str, normalize: bool = False) -> str:
    """``name``: ``keep`` columns, the five codes (double) and the two numbers (double) of ``source`` rows."""
    joins, codes = [], []
    for c in CATEGORIES:
        value = _norm(f"r.{c}") if normalize else f"r.{c}"
        joins.append(f"LEFT JOIN {vocab} AS v_{c} ON v_{c}.\"column\" = '{c}' AND v_{c}.value = {value}")
        size = f"(SELECT size FROM {vocab}_size WHERE \"column\" = '{c}')"
        codes.append(f"CAST(coalesce(v_{c}.rank, {size}) AS DOUBLE) AS {c}Vec")
    numbers = ", ".join(f"CAST(r.{n} AS DOUBLE) AS {n}" for n in NUMBERS)
    return f"""{name} AS (
  SELECT {keep}, {', '.join(codes)}, {numbers}
  FROM {source} AS r {' '.join(joins)}
)"""


def _features_list(alias: str = "") -> str:
    prefix = f"{alias}." if alias else ""
    return "[" + ", ".join(f"{prefix}{f}" for f in FEATURES) + "]"


def moments_cte(name: str, encoded: str) -> str:
    cov = "[" + ", ".join(
        "[" + ", ".join(f"covar_pop({a}, {b})" for b in FEATURES) + "]" for a in FEATURES
    ) + "]"
    raw = "[" + ", ".join("[" + ", ".join(f"avg({a} * {b})" for b in FEATURES) + "]" for a in FEATURES) + "]"
    return f"""{name} AS (
  SELECT count(*) AS n,
    [{', '.join(f'avg({f})' for f in FEATURES)}] AS mx, avg(label) AS my,
    [{', '.join(f'stddev_pop({f})' for f in FEATURES)}] AS sx, stddev_pop(label) AS sy,
    {cov} AS gc, [{', '.join(f'covar_pop({f}, label)' for f in FEATURES)}] AS cc,
    {raw} AS gu, [{', '.join(f'avg({f} * label)' for f in FEATURES)}] AS cu
  FROM {encoded}
)"""


def weights_cte(name: str, settings: str, moments: str) -> str:
    """``name``: (candidate_id, fit_intercept, w, b) for every row of ``settings``.

    ``settings`` has candidate_id, reg_param, elastic_net_param, fit_intercept.
    """
    zero = "[" + ", ".join(["0.0::DOUBLE"] * WIDTH) + "]"
    g = "(CASE WHEN q.fit_intercept THEN m.gc ELSE m.gu END)"
    c = "(CASE WHEN q.fit_intercept THEN m.cc ELSE m.cu END)"
    z = f"({c}[j] - list_sum(list_transform(range(1, {WIDTH + 1}), lambda k: {g}[j][k] * d.w[k])) + {g}[j][j] * d.w[j])"
    step = (
        f"CASE WHEN m.sx[j] = 0 THEN 0.0 ELSE sign({z}) * greatest(abs({z}) - q.reg_param * q.elastic_net_param * m.sx[j], 0.0)"
        f" / ({g}[j][j] + q.reg_param * (1 - q.elastic_net_param) * m.sx[j] * m.sx[j] / m.sy) END"
    )
    iterations = SWEEPS * WIDTH
    return f"""{name}_steps AS (
  SELECT candidate_id, 0 AS it, {zero} AS w FROM {settings}
  UNION ALL
  SELECT d.candidate_id, d.it + 1,
    list_transform(range(1, {WIDTH + 1}), lambda j: CASE WHEN j = (d.it % {WIDTH}) + 1 THEN {step} ELSE d.w[j] END)
  FROM {name}_steps AS d JOIN {settings} AS q ON q.candidate_id = d.candidate_id JOIN {moments} AS m ON TRUE
  WHERE d.it < {iterations}
), {name} AS (
  SELECT d.candidate_id, q.fit_intercept, d.w,
    CASE WHEN q.fit_intercept THEN m.my - list_sum(list_transform(range(1, {WIDTH + 1}), lambda k: d.w[k] * m.mx[k])) ELSE 0.0 END AS b
  FROM {name}_steps AS d JOIN {settings} AS q ON q.candidate_id = d.candidate_id JOIN {moments} AS m ON TRUE
  WHERE d.it = {iterations}
)"""


def _prediction(weights: str, rows: str) -> str:
    return f"({weights}.b + list_sum(list_transform(range(1, {WIDTH + 1}), lambda k: {weights}.w[k] * {_features_list(rows)}[k])))"


def _terms(weights: str, extra: str = "") -> str:
    names = "[" + ", ".join(f"'{f}'" for f in FEATURES) + "]"
    return f"""SELECT {extra}unnest({names} || ['intercept']) AS term, unnest({weights}.w || [{weights}.b]) AS weight FROM {weights}"""


def _setting(candidate_id: int, reg: float, alpha: float, intercept: bool) -> str:
    return f"SELECT {candidate_id} AS candidate_id, {reg}::DOUBLE AS reg_param, {alpha}::DOUBLE AS elastic_net_param, {str(intercept).upper()} AS fit_intercept"


def _fit_one(reg: float, alpha: float, intercept: bool) -> str:
    return f"""WITH RECURSIVE {SPLIT_CTE},
training AS (SELECT * FROM split WHERE side = 'training'),
{vocab_cte('vocab', 'training')},
{encode_cte('enc', 'training', 'vocab', 'r.label')},
{moments_cte('mom', 'enc')},
setting AS ({_setting(0, reg, alpha, intercept)}),
{weights_cte('fitted', 'setting', 'mom')}
{_terms('fitted')}"""


FIT_RIDGE_SQL = _fit_one(0.01, 0.0, True)
FIT_LASSO_SQL = _fit_one(0.1, 1.0, True)
FIT_ELASTIC_NET_SQL = _fit_one(0.1, 0.5, True)
FIT_NO_INTERCEPT_SQL = _fit_one(0.01, 0.0, False)

_GRID_CTES = f"""{SPLIT_CTE},
fit_rows AS (SELECT * FROM split WHERE fit_side = 'fit'),
validation_rows AS (SELECT * FROM split WHERE fit_side = 'validation'),
{vocab_cte('fit_vocab', 'fit_rows')},
{encode_cte('fit_enc', 'fit_rows', 'fit_vocab', 'r.label')},
{encode_cte('val_enc', 'validation_rows', 'fit_vocab', 'r.jobId, r.label')},
{moments_cte('fit_mom', 'fit_enc')},
grid AS (SELECT candidate_id, reg_param, elastic_net_param, fit_intercept FROM tuning_grid),
{weights_cte('grid_fitted', 'grid', 'fit_mom')},
scored AS (
  SELECT g.candidate_id, sqrt(avg(power({_prediction('g', 'v')} - v.label, 2))) AS validation_rmse
  FROM val_enc AS v JOIN grid_fitted AS g ON TRUE GROUP BY g.candidate_id
),
best AS (SELECT candidate_id FROM scored ORDER BY validation_rmse, candidate_id LIMIT 1)"""

GRID_SEARCH_SQL = f"""WITH RECURSIVE {_GRID_CTES}
SELECT CAST(t.candidate_id AS INTEGER) AS candidate_id, t.reg_param, t.fit_intercept, t.elastic_net_param,
       s.validation_rmse, t.candidate_id = (SELECT candidate_id FROM best) AS is_best
FROM tuning_grid AS t JOIN scored AS s ON s.candidate_id = t.candidate_id"""

GRID_WEIGHTS_SQL = f"""WITH RECURSIVE {_GRID_CTES}
SELECT CAST(candidate_id AS INTEGER) AS candidate_id, term, weight FROM ({_terms('grid_fitted', 'candidate_id, ')})"""

FIT_WITH_VOCABULARY_SQL = f"""WITH RECURSIVE {_GRID_CTES}
SELECT v.jobId, v.label, {_prediction('g', 'v')} AS prediction
FROM val_enc AS v JOIN grid_fitted AS g ON g.candidate_id = (SELECT min(candidate_id) FROM tuning_grid)"""

_MODEL_CTES = f"""{_GRID_CTES},
training AS (SELECT * FROM split WHERE side = 'training'),
holdout AS (SELECT * FROM split WHERE side = 'holdout'),
{vocab_cte('vocab', 'training')},
{encode_cte('enc', 'training', 'vocab', 'r.label')},
{moments_cte('mom', 'enc')},
winner AS (SELECT candidate_id, reg_param, elastic_net_param, fit_intercept FROM tuning_grid WHERE candidate_id = (SELECT candidate_id FROM best)),
{weights_cte('model', 'winner', 'mom')},
{encode_cte('holdout_enc', 'holdout', 'vocab', 'r.jobId, r.label')},
holdout_scored AS (SELECT h.jobId, h.label, {_prediction('model', 'h')} AS prediction FROM holdout_enc AS h JOIN model ON TRUE),
{SCORING_CTE},
{encode_cte('scoring_norm', 'scoring', 'vocab', 'r.jobId', normalize=True)},
{encode_cte('scoring_raw', 'scoring', 'vocab', 'r.jobId')},
priced AS (SELECT s.jobId, {_prediction('model', 's')} AS prediction FROM scoring_norm AS s JOIN model ON TRUE),
priced_raw AS (SELECT s.jobId, {_prediction('model', 's')} AS prediction FROM scoring_raw AS s JOIN model ON TRUE)"""


def _truncated(expr: str) -> str:
    return f"CASE WHEN {expr} > -2147483649.0 AND {expr} < 2147483648.0 THEN CAST(trunc({expr}) AS INTEGER) END"


_METRICS = """CAST(count(*) AS BIGINT) AS rows,
  var_pop(prediction) + power(avg(prediction) - avg(label), 2) AS explained_variance,
  CASE WHEN var_pop(label) > 0 THEN 1 - avg(power(prediction - label, 2)) / var_pop(label) END AS r2,
  avg(power(prediction - label, 2)) AS mse, sqrt(avg(power(prediction - label, 2))) AS rmse"""
_ERRORS = """min(abs(prediction - label) / label) AS min_error, avg(abs(prediction - label) / label) AS mean_error,
  max(abs(prediction - label) / label) AS max_error"""
_PREDICTIONS = "min(prediction) AS min_prediction, avg(prediction) AS mean_prediction, max(prediction) AS max_prediction"

BEST_MODEL_SQL = f"""WITH RECURSIVE {_MODEL_CTES}
SELECT CAST(model.candidate_id AS INTEGER) AS candidate_id, t.term, t.weight,
       CAST((SELECT size FROM vocab_size WHERE "column" || 'Vec' = t.term) AS INTEGER) AS vocabulary_size
FROM ({_terms('model')}) AS t JOIN model ON TRUE"""

SCORE_HOLDOUT_SQL = f"WITH RECURSIVE {_MODEL_CTES}\nSELECT jobId, label, prediction FROM holdout_scored"
RELATIVE_ERROR_SQL = (
    f"WITH RECURSIVE {_MODEL_CTES}\nSELECT jobId, label, prediction, abs(prediction - label) / label AS relative_error FROM holdout_scored"
)
REGRESSION_METRICS_SQL = f"WITH RECURSIVE {_MODEL_CTES}\nSELECT {_METRICS} FROM holdout_scored"
ERROR_SUMMARY_SQL = f"WITH RECURSIVE {_MODEL_CTES}\nSELECT {_ERRORS} FROM holdout_scored"
PREDICTION_SUMMARY_SQL = f"WITH RECURSIVE {_MODEL_CTES}\nSELECT {_PREDICTIONS} FROM holdout_scored"
EVALUATION_REPORT_SQL = f"WITH RECURSIVE {_MODEL_CTES}\nSELECT {_METRICS}, {_ERRORS}, {_PREDICTIONS} FROM holdout_scored"
SCORE_UNLABELLED_SQL = f"WITH RECURSIVE {_MODEL_CTES}\nSELECT jobId, prediction FROM priced"
SALARY_PREDICTIONS_SQL = (
    f"WITH RECURSIVE {_MODEL_CTES}\nSELECT jobId AS JobId, {_truncated('prediction')} AS salary FROM priced ORDER BY JobId"
)
SALARY_PREDICTIONS_RAW_SQL = (
    f"WITH RECURSIVE {_MODEL_CTES}\nSELECT jobId AS JobId, {_truncated('prediction')} AS salary FROM priced_raw ORDER BY JobId"
)

ENCODE_CATEGORIES_SQL = f"""WITH {SPLIT_CTE},
training AS (SELECT * FROM split WHERE side = 'training'),
{vocab_cte('vocab', 'training')},
{encode_cte('enc', 'split', 'vocab', 'r.jobId, r.companyId, r.jobType, r.degree, r.major, r.industry, r.yearsExperience AS years_, r.milesFromMetropolis AS miles_, r.label')}
SELECT jobId, companyId, jobType, degree, major, industry, years_ AS yearsExperience, miles_ AS milesFromMetropolis, label,
       {', '.join(f'{c}Vec' for c in CATEGORIES)}
FROM enc"""

ASSEMBLE_FEATURES_SQL = f"""WITH {SPLIT_CTE},
training AS (SELECT * FROM split WHERE side = 'training'),
{vocab_cte('vocab', 'training')},
{encode_cte('enc', 'split', 'vocab', 'r.jobId, r.label')}
SELECT jobId, label, {_features_list()} AS features FROM enc"""

# Job name to reference SQL for the model jobs.
MODEL_STATEMENTS = {
    "fit_ridge": FIT_RIDGE_SQL,
    "fit_lasso": FIT_LASSO_SQL,
    "fit_elastic_net": FIT_ELASTIC_NET_SQL,
    "fit_no_intercept": FIT_NO_INTERCEPT_SQL,
    "grid_search": GRID_SEARCH_SQL,
    "grid_weights": GRID_WEIGHTS_SQL,
    "fit_with_vocabulary": FIT_WITH_VOCABULARY_SQL,
    "best_model": BEST_MODEL_SQL,
    "score_holdout": SCORE_HOLDOUT_SQL,
    "relative_error": RELATIVE_ERROR_SQL,
    "regression_metrics": REGRESSION_METRICS_SQL,
    "error_summary": ERROR_SUMMARY_SQL,
    "prediction_summary": PREDICTION_SUMMARY_SQL,
    "evaluation_report": EVALUATION_REPORT_SQL,
    "score_unlabelled": SCORE_UNLABELLED_SQL,
    "salary_predictions": SALARY_PREDICTIONS_SQL,
    "salary_predictions_raw": SALARY_PREDICTIONS_RAW_SQL,
    "encode_categories": ENCODE_CATEGORIES_SQL,
    "assemble_features": ASSEMBLE_FEATURES_SQL,
}
