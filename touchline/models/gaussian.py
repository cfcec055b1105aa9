"""The standard normal distribution on NumPy arrays, for use inside tasks."""

import math

import numpy as np

from touchline.functions.normal import TAIL_DENOMINATOR, TAIL_CUTOFF, TAIL_NUMERATOR

_LOG_ROOT_TWO_PI = 0.5 * math.log(2 * math.pi)

# Beyond this distance a continued fraction gives the tail with a smaller relative error than Hart's ratio.
_TAIL_THRESHOLD = 7.0

# Abramowitz and Stegun 26.2.23: a first guess of a quantile, highest power first.
_GUESS_NUMERATOR = (0.010328, 0.802853, 2.515517)
_GUESS_DENOMINATOR = (0.001308, 0.189269, 1.432788, 1.0)


def _evaluate_rational(
    numerator: tuple[float, ...], denominator: tuple[float, ...], at: np.ndarray
) -> np.ndarray:
    def polynomial(coefficients: tuple[float, ...]) -> np.ndarray:
        total = coefficients[0] * at
        for coefficient in coefficients[1:-1]:
            total += coefficient
            total *= at
        total += coefficients[-1]
        return total

    return polynomial(numerator) / polynomial(denominator)


def cdf(z: np.ndarray) -> np.ndarray:
    """The chance of a value below ``z``."""
    distance = np.minimum(np.abs(z), TAIL_CUTOFF)
    tail = np.exp(-0.5 * distance * distance) * _evaluate_rational(
        TAIL_NUMERATOR, TAIL_DENOMINATOR, distance
    )
    return np.abs((z > 0) - tail)


def log_pdf(z: np.ndarray) -> np.ndarray:
    """The logarithm of the density."""
    return -0.5 * z * z - _LOG_ROOT_TWO_PI


def log_cdf(z: np.ndarray) -> np.ndarray:
    """The logarithm of :func:`cdf`, which stays accurate where the chance itself underflows."""
    result = np.log(cdf(np.maximum(z, -_TAIL_THRESHOLD)))
    far = z < -_TAIL_THRESHOLD
    if far.any():
        fraction = distance = -z[far]
        for depth in range(12, 0, -1):
            fraction = distance + depth / fraction
        result[far] = log_pdf(distance) - np.log(fraction)
    return result


def log_interval_probability(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The logarithm of the chance of an interval, mirrored into the lower tail where precision is best."""
    upper = log_cdf(np.minimum(high, -low))
    return upper + np.log(-np.expm1(log_cdf(np.minimum(low, -high)) - upper))


def quantile(chance: np.ndarray) -> np.ndarray:
    """The inverse of :func:`cdf`: a rational guess, refined by one Halley step."""
    tail = np.maximum(np.minimum(chance, 1 - chance), np.finfo(chance.dtype).tiny)
    root = np.sqrt(-2 * np.log(tail))
    guess = _evaluate_rational(_GUESS_NUMERATOR, _GUESS_DENOMINATOR, root) - root
    miss = (cdf(guess) - tail) / np.exp(log_pdf(guess))
    return np.copysign(guess - miss / (1 + 0.5 * guess * miss), chance - 0.5)
