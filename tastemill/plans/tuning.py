"""Parameter validation and reports over logged tuning runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import tuning as ops
from tastemill.sources.tables import Tables


def param_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct typed candidate, parsed and graded ok / warn / error."""
    return ops.validate_param_text(Tables(spark, tables_dir).param_grid())


_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

PARAM_VALIDATION_SQL = f"""
WITH g AS (SELECT DISTINCT * FROM param_grid),
t AS (SELECT grid, pos, trim(rank, ' \t\n\r') AS r, trim(reg_param, ' \t\n\r') AS l, trim(max_iter, ' \t\n\r') AS i FROM g),
n AS (SELECT grid, pos,
        CASE WHEN regexp_full_match(r, {_NUM}) THEN r::DOUBLE END AS rn,
        CASE WHEN regexp_full_match(l, {_NUM}) THEN l::DOUBLE END AS ln,
        CASE WHEN regexp_full_match(i, {_NUM}) THEN i::DOUBLE END AS itn FROM t),
p AS (SELECT grid, pos,
        CASE WHEN rn > 0 AND rn = floor(rn) AND rn <= 2147483647 THEN rn::INT END AS rank,
        CASE WHEN ln > 0 THEN ln END AS reg_param,
        CASE WHEN itn > 0 AND itn = floor(itn) AND itn <= 2147483647 THEN itn::INT END AS max_iter FROM n)
SELECT grid, pos, rank, reg_param, max_iter,
  CASE WHEN rank IS NULL OR reg_param IS NULL OR max_iter IS NULL THEN 'error'
       WHEN max_iter > 10 OR reg_param > 1 THEN 'warn' ELSE 'ok' END AS status,
  CASE WHEN rank IS NULL THEN 'rank' WHEN reg_param IS NULL THEN 'reg_param'
       WHEN max_iter IS NULL THEN 'max_iter' WHEN max_iter > 10 THEN 'max_iter_large'
       WHEN reg_param > 1 THEN 'reg_param_large' END AS problem
FROM p
"""


def best_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged run, the candidate with the lowest validation RMSE (first in grid order on ties)."""
    return ops.best_per_run(Tables(spark, tables_dir).tuning_results())


_SCORES = (
    "SELECT DISTINCT * FROM tuning_results "
    "WHERE rmse IS NOT NULL AND NOT isnan(rmse) AND coalesce(n_scored <> 0, true)"
)

BEST_PARAMS_SQL = f"""
WITH s AS ({_SCORES}),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY rmse, grid_pos) AS rn FROM s)
SELECT run_id, grid_pos, rank, reg_param, max_iter, rmse FROM r WHERE rn = 1
"""


def tuning_candidate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per candidate across logged runs: runs scoring it, mean/min/max RMSE and wins."""
    return ops.candidate_summary(Tables(spark, tables_dir).tuning_results())


TUNING_CANDIDATE_SUMMARY_SQL = f"""
WITH s AS ({_SCORES}),
b AS ({BEST_PARAMS_SQL}),
w AS (SELECT grid_pos, rank, reg_param, max_iter, count(*) AS n_wins FROM b GROUP BY ALL)
SELECT s.grid_pos, s.rank, s.reg_param, s.max_iter, count(DISTINCT s.run_id)::BIGINT AS n_runs,
       avg(s.rmse) AS mean_rmse, min(s.rmse) AS min_rmse, max(s.rmse) AS max_rmse,
       coalesce(any_value(w.n_wins), 0)::BIGINT AS n_wins
FROM s LEFT JOIN w USING (grid_pos, rank, reg_param, max_iter)
GROUP BY s.grid_pos, s.rank, s.reg_param, s.max_iter
"""


def tuning_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged run: rows, candidates, repeats, scores, zero-unscored rows and a status."""
    return ops.run_audit(Tables(spark, tables_dir).tuning_results())


TUNING_RUN_AUDIT_SQL = f"""
WITH d AS (SELECT run_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM tuning_results) GROUP BY run_id),
s AS (SELECT run_id, count(DISTINCT grid_pos) AS n_scores FROM ({_SCORES}) GROUP BY run_id),
a AS (SELECT run_id, count(*) AS n_rows, count(DISTINCT grid_pos) AS n_candidates,
             count(*) FILTER (WHERE rmse = 0.0 AND n_scored = 0) AS n_zero_unscored
      FROM tuning_results GROUP BY run_id)
SELECT a.run_id, a.n_rows::BIGINT AS n_rows, a.n_candidates::BIGINT AS n_candidates,
       (a.n_rows - d.n_distinct)::BIGINT AS n_repeated, coalesce(s.n_scores, 0)::BIGINT AS n_scores,
       a.n_zero_unscored::BIGINT AS n_zero_unscored,
       CASE WHEN coalesce(s.n_scores, 0) = 0 THEN 'no_score'
            WHEN a.n_candidates < 16 THEN 'incomplete' ELSE 'ok' END AS status
FROM a JOIN d USING (run_id) LEFT JOIN s USING (run_id)
"""
