"""Queries on MCMC sampler traces."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import chains
from touchline.sources.tables import read_table

_FINITE_VALUES_CTE = (
    "finite AS (SELECT DISTINCT * FROM chain_traces WHERE isfinite(value))"
)


def _z_scores_sql(num_burn_in_candidates: int) -> str:
    """Build CTEs that compute Geweke z-scores directly from the definition, summing over each lag.

    Scores are computed after discarding the first 0 to ``num_burn_in_candidates - 1`` tenths of each chain.
    """
    return f"""{_FINITE_VALUES_CTE},
numbered AS (
    SELECT *, row_number() OVER (series ORDER BY iteration) AS place, count(*) OVER series AS total
    FROM finite WINDOW series AS (PARTITION BY chain_id, minute, parameter)
),
kept AS (
    SELECT chain_id, minute, parameter, range::INT AS tenths, value,
           place - range * total // 10 AS i, total - range * total // 10 AS n
    FROM numbered, range({num_burn_in_candidates}) WHERE i > 0
),
segments AS (
    SELECT *, count(*) OVER segment AS m, floor(sqrt(m)) AS lags, avg(value) OVER segment AS mean,
           min(value) OVER segment = max(value) OVER segment AS flat
    FROM (SELECT *, i <= n // 10 AS early FROM kept WHERE early OR i > n - n // 2)
    WINDOW segment AS (PARTITION BY chain_id, minute, parameter, tenths, early)
),
terms AS (
    SELECT chain_id, minute, parameter, tenths, early, a.mean, a.flat,
           sum((1 - abs(a.i - b.i) / (a.lags + 1)) * (a.value - a.mean) * (b.value - a.mean) / a.m / a.m) AS variance
    FROM segments a JOIN segments b USING (chain_id, minute, parameter, tenths, early)
    WHERE abs(a.i - b.i) <= a.lags GROUP BY ALL
),
scores AS (
    SELECT chain_id, minute, parameter, tenths, n,
           CASE WHEN n >= 20 AND NOT bool_and(flat) THEN sum(if(early, mean, -mean)) / sqrt(sum(variance)) END AS z
    FROM (SELECT DISTINCT chain_id, minute, parameter, tenths, n FROM kept)
    LEFT JOIN terms USING (chain_id, minute, parameter, tenths) GROUP BY chain_id, minute, parameter, tenths, n
)"""


def geweke_diagnostic(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Geweke convergence test on each chain, comparing the means of its first and last segments."""
    return chains.geweke_test(read_table(spark, folder, "chain_traces"))


GEWEKE_TEST_SQL = f"""
WITH {_z_scores_sql(1)} SELECT chain_id, minute, parameter, n, z, abs(z) <= 1.96 AS converged FROM scores"""


def burn_in_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find each chain's shortest burn-in after which both cutoff parameters pass the Geweke test."""
    return chains.find_burn_in(read_table(spark, folder, "chain_traces"))


BURN_IN_SQL = f"""
WITH {_z_scores_sql(6)},
passing AS (
    SELECT chain_id, minute, tenths, a.z AS z_delta1, b.z AS z_delta2
    FROM scores a JOIN scores b USING (chain_id, minute, tenths)
    WHERE a.parameter = 'delta1' AND b.parameter = 'delta2' AND abs(a.z) <= 1.96 AND abs(b.z) <= 1.96
    QUALIFY row_number() OVER (PARTITION BY chain_id, minute ORDER BY tenths) = 1
)
SELECT chain_id, minute, tenths IS NOT NULL AS converged, tenths AS burn_in_tenths, z_delta1, z_delta2
FROM (SELECT DISTINCT chain_id, minute FROM chain_traces) LEFT JOIN passing USING (chain_id, minute)"""


def posterior_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each parameter's posterior mean, standard deviation, 95% interval and scaled effect after thinning."""
    return chains.summarise_posterior(read_table(spark, folder, "chain_traces"))


POSTERIOR_SUMMARY_SQL = f"""
WITH {_FINITE_VALUES_CTE}
SELECT minute, parameter, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
       quantile_cont(value, 0.025) AS lo, quantile_cont(value, 0.975) AS hi,
       CASE WHEN min(value) < max(value) THEN mean / sd END AS scaled
FROM finite WHERE iteration > 100 AND iteration % 10 = 0 GROUP BY minute, parameter"""


def approx_posterior_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate posterior medians and 95% credible intervals from unthinned chains."""
    return chains.approximate_intervals(read_table(spark, folder, "chain_traces"))
