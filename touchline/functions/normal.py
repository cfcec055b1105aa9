"""The standard normal CDF as a Spark expression, since Spark has no built-in ``erf``."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Coefficients of Hart's (1968) approximation of the upper tail, exp(-z^2 / 2) * numerator(z) / denominator(z),
# with the highest power first. Its absolute error is below 1e-15.
TAIL_NUMERATOR = (
    3.52624965998911e-02,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
TAIL_DENOMINATOR = (
    8.83883476483184e-02,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)

# Beyond this cutoff the tail probability underflows to zero in double precision.
TAIL_CUTOFF = 40.0


def _polynomial_sql(coefficients: tuple[float, ...], x: str) -> str:
    return reduce(
        lambda acc, coeff: f"({acc} * {x} + {coeff})",
        (f"{value:.16e}" for value in coefficients),
    )


def normal_cdf_sql(z: str) -> str:
    """Return portable SQL for the standard normal CDF evaluated at the expression ``z``.

    The SQL is branch-free, so generated code evaluates ``z`` only once.
    """
    abs_z = f"least(abs({z}), {TAIL_CUTOFF:e})"
    ratio = f"{_polynomial_sql(TAIL_NUMERATOR, abs_z)} / {_polynomial_sql(TAIL_DENOMINATOR, abs_z)}"
    return f"abs(CAST(({z}) > 0 AS INT) - exp(-{abs_z} * {abs_z} / 2) * {ratio})"


def normal_cdf(z: str) -> Column:
    """Return :func:`normal_cdf_sql` as a Column."""
    return expr(normal_cdf_sql(z))
