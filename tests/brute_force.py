"""Brute-force reference implementations of logic that SQL cannot express. They share no code with the library."""

import math
import re
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np
import pyarrow.parquet as pq

from touchline.vocabulary import LOG_COLUMNS

NOISE_STD = math.sqrt(200)


def read_rows(folder: str, table_name: str) -> list[dict]:
    """Read all rows of a Parquet table as dicts."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def _children(nodes: list, name: str) -> list:
    return [
        child for node in nodes for child in node.childNodes if child.nodeName == name
    ]


def parse_log_cell(text: str | None, kind: str) -> tuple[str, str | None, list]:
    """Return an XML log's parse status, its document (wrapped in a root element if needed), and its records."""
    stripped = (text or "").lstrip(" \t\r\n")
    if not stripped.startswith("<"):
        return "not_xml" if stripped else "missing", None, []
    status, document = (
        ("rooted", text)
        if stripped.startswith(f"<{kind}>")
        else ("wrapped", f"<{kind}>{text}</{kind}>")
    )
    try:
        return (
            status,
            document,
            _children([minidom.parseString(document).documentElement], "value"),
        )
    except ExpatError:
        return "malformed", document, []


def get_text_at_path(record, path: str, occurrence: int = 0) -> str | None:
    """Return the leading text of the element at ``path`` within a record, or None if there is none."""
    nodes, text = [record], ""
    for tag in path.split("/"):
        nodes = _children(nodes, tag)
    for child in nodes[occurrence].childNodes if occurrence < len(nodes) else ():
        if child.nodeType == child.ELEMENT_NODE:
            break
        if child.nodeType in (child.TEXT_NODE, child.CDATA_SECTION_NODE):
            text += child.data
    return text or None


def get_integer_at_path(record, path: str, occurrence: int = 0) -> int | None:
    """Parse the text at ``path`` as a 64-bit integer, returning None if it is missing or invalid."""
    text = (get_text_at_path(record, path, occurrence) or "").strip(" \t\r\n")
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def incidents_in(matches: list[dict]) -> list[tuple]:
    """Extract incident rows from the XML logs of the given matches."""
    rows = []
    for match in matches:
        for kind in LOG_COLUMNS:
            for record in parse_log_cell(match.get(kind), kind)[2]:
                code = get_text_at_path(record, f"{kind}_type")
                description = get_text_at_path(record, "subtype")
                participant_ids = [
                    get_integer_at_path(record, name)
                    for name in ("player1", "player2", "team")
                ]
                coords = [
                    get_integer_at_path(record, "coordinates/value", axis)
                    for axis in (0, 1)
                ]
                elapsed = [
                    get_integer_at_path(record, name)
                    for name in ("elapsed", "elapsed_plus")
                ]
                subtypes = (code, description) if code else (description, None)
                rows.append(
                    (
                        get_integer_at_path(record, "id"),
                        kind,
                        *subtypes,
                        *participant_ids,
                        *coords,
                        *elapsed,
                        match["id"],
                    )
                )
    return [row for row in rows if row[0] is not None]


normal_cdf = np.vectorize(lambda z: 0.5 * math.erfc(-z / math.sqrt(2)))


def standardise(
    strengths: np.ndarray, train_rows: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Mean-impute and standardise strengths, using statistics computed on ``train_rows``."""
    mean = np.nanmean(strengths[train_rows], axis=0)
    imputed = np.where(np.isnan(strengths), mean, strengths)
    return (imputed - mean) / imputed[train_rows].std(axis=0)


def full_covariance(minute: int) -> np.ndarray:
    """Return the prior covariance of a full model's weights and cutoffs, in the order they are saved."""
    covariance = np.diag([0.0] * 16 * minute + [1, 1, 200**2, 200**2])
    lags = np.abs(np.subtract.outer(np.arange(minute), np.arange(minute)))
    covariance[:-4, :-4] = np.kron(np.exp(-lags), np.eye(16))
    return covariance


class Posterior:
    """Log posterior of an ordered probit model over its weights and two cutoffs."""

    def __init__(self, x: np.ndarray, outcomes: np.ndarray, covariance: np.ndarray):
        self.precision = np.linalg.inv(covariance)
        self.lower = np.column_stack([-x, outcomes == 0, outcomes == 1]) / NOISE_STD
        self.upper = np.column_stack([-x, outcomes == -1, outcomes == 0]) / NOISE_STD
        self.outcomes = outcomes

    def _edges(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = np.where(self.outcomes == -1, -50, self.lower @ params)
        return low, np.where(self.outcomes == 1, 50, self.upper @ params)

    def value(self, params: np.ndarray) -> float:
        """Return the log posterior, up to a constant."""
        low, high = self._edges(params)
        return (
            np.log(normal_cdf(high) - normal_cdf(low)).sum()
            - params @ self.precision @ params / 2
        )

    def mode(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the mode, found by undamped Newton steps, and the inverse negative Hessian at the mode."""
        params = np.append(np.zeros(len(self.precision) - 2), [-5, 5])
        for _ in range(12):
            low, high = self._edges(params)
            likelihood = normal_cdf(high) - normal_cdf(low)
            low_ratio, high_ratio = (
                np.exp(-(z**2) / 2) / math.sqrt(2 * math.pi) / likelihood
                for z in (low, high)
            )
            scores = self.upper.T * high_ratio - self.lower.T * low_ratio
            second_order = (
                self.upper.T * (high * high_ratio) @ self.upper
                - self.lower.T * (low * low_ratio) @ self.lower
            )
            neg_hessian = scores @ scores.T + second_order + self.precision
            params = params + np.linalg.solve(
                neg_hessian, scores.sum(axis=1) - self.precision @ params
            )
        return params, np.linalg.inv(neg_hessian)


def predict_probabilities(x: np.ndarray, params: np.ndarray) -> np.ndarray:
    """Return the (loss, draw, win) probabilities of each match, given the weights and cutoffs in ``params``."""
    cumulative_probs = normal_cdf(
        (params[-2:] - (x @ params[:-2])[:, None]) / NOISE_STD
    )
    return np.diff(cumulative_probs, prepend=0, append=1)
