"""Samples segmentations without replacement: A-star search for the paths with the top Gumbel-perturbed scores.

A hypothesis is a prefix of a path. Its priority is the largest perturbed log probability of any of its completions,
which is a Gumbel variable located at the prefix's log probability, truncated by its parent's priority (Maddison,
Tarlow and Minka 2014; Kool, van Hoof and Welling 2019). That heuristic is exact: one child inherits the priority
and is expanded next. A popped hypothesis is therefore extended directly to a full path, and the sibling edges along
that path are added to the agenda. All texts in a lattice are searched in lockstep.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from touchline.llm.arrays import (
    lengths_to_offsets,
    chain,
    offsets_to_row_indices,
    ranges,
    find_run_offsets,
    mix64,
)
from touchline.llm.piece_lattice import UNIT, Lattice

# Upper bound on Gumbel noise from 32 random bits, used to bound the priority of every extension of a prefix.
_MAX_NOISE = 23

# A hypothesis follows the path at index ``parent`` up to byte offset ``place``, then takes ``edge``.
_HYPOTHESIS_DTYPE = np.dtype(
    [
        ("text", "i8"),
        ("priority", "f8"),
        ("parent", "i8"),
        ("place", "i8"),
        ("edge", "i8"),
    ]
)


@dataclass(frozen=True)
class Paths:
    """One sampled path for each of ``texts``: ragged arrays of edges and their start byte offsets, plus path scores."""

    texts: np.ndarray
    edges: np.ndarray
    places: np.ndarray
    bounds: np.ndarray
    log_prob: np.ndarray
    perturbed: np.ndarray


def sample_paths(
    lattice: Lattice, seeds: np.ndarray, n_samples: int
) -> Iterator[tuple[Paths, np.ndarray]]:
    """Yield up to ``n_samples`` paths per text, best first, with their log inclusion probabilities.

    The inclusion probability is the probability of outscoring the best unsampled path. Its inverse is an unbiased
    importance weight for the sample.
    """
    agenda = np.zeros(len(seeds), _HYPOTHESIS_DTYPE)
    agenda["text"], agenda["priority"] = np.arange(len(seeds)), _gumbel(mix64(seeds))
    agenda["place"], agenda["parent"] = lattice.text_bounds[:-1], -1
    sampled = []
    while len(sampled) < n_samples and len(agenda):
        best_idx = find_run_offsets(agenda["text"])[:-1]
        streams = chain(seeds, np.uint64(len(sampled))) - lattice.text_bounds[:-1].view(
            np.uint64
        )
        paths, cum_log_prob = _complete_hypotheses(
            lattice, agenda[best_idx], sampled, streams
        )
        n_remaining = n_samples - len(sampled)
        siblings = _expand_siblings(
            lattice, paths, cum_log_prob, agenda[best_idx], streams, n_remaining
        )
        siblings["parent"] = len(sampled)
        agenda = _prune_agenda(
            np.concatenate([np.delete(agenda, best_idx), siblings]), n_remaining
        )
        sampled.append(paths)
    threshold = np.full(len(seeds), -np.inf)
    threshold[agenda["text"]] = agenda["priority"]
    for paths in sampled:
        margin = paths.log_prob - threshold[paths.texts]
        yield paths, np.where(
            margin < -30, margin, np.log(-np.expm1(-np.exp(margin.clip(-30, 30))))
        )


def _gumbel(hashes: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(((hashes >> np.uint64(32)) + 0.5) / UNIT))


def _complete_hypotheses(
    lattice: Lattice, popped: np.ndarray, sampled: list[Paths], streams: np.ndarray
) -> tuple[Paths, np.ndarray]:
    """Complete each hypothesis by sampling edges in all words at once. Also return the cumulative log probability."""
    texts = popped["text"]
    starts = lattice.text_bounds[popped["text"]]
    ends = lattice.text_bounds[popped["text"] + 1]
    edge_by_offset = np.full(lattice.text_bounds[-1], -1, np.int32)
    for parent_idx, parent in enumerate(sampled):
        mask = popped["parent"] == parent_idx
        low = np.searchsorted(parent.places, starts[mask])
        high = np.searchsorted(parent.places, popped["place"][mask])
        prefix_idx = ranges(low, high - low)
        edge_by_offset[parent.places[prefix_idx]] = parent.edges[prefix_idx]
    forked = popped[popped["parent"] >= 0]
    edge_by_offset[forked["place"]] = forked["edge"]
    forked = forked[lattice.target[forked["edge"]] > 0]

    first_word = np.searchsorted(
        lattice.word_bounds, popped["place"] + (popped["parent"] >= 0)
    )
    counts = np.searchsorted(lattice.word_bounds, ends) - first_word
    words = ranges(first_word, counts)
    nodes = np.append(lattice.word_node.take(words), lattice.target[forked["edge"]])
    offsets = np.append(
        lattice.word_bounds.take(words),
        forked["place"] + lattice.length[forked["edge"]],
    )
    stream = np.append(np.repeat(streams[texts], counts), streams[forked["text"]])
    while len(nodes):
        draws = (mix64(stream + offsets.view(np.uint64)) >> np.uint64(32)).view(
            np.int64
        )
        edges = lattice.first_edge.take(nodes)
        pending = np.flatnonzero(draws >= lattice.upper.take(edges))
        while len(pending):
            edges[pending] = next_edges = edges.take(pending) + 1
            pending = pending.compress(
                draws.take(pending) >= lattice.upper.take(next_edges)
            )
        edge_by_offset[offsets] = edges
        nodes = lattice.target.take(edges)
        active = np.flatnonzero(nodes > 0)
        nodes = nodes.take(active)
        offsets = (offsets + lattice.length.take(edges)).take(active)
        stream = stream.take(active)

    offsets = np.flatnonzero(edge_by_offset >= 0)
    edges = edge_by_offset.take(offsets)
    bounds = np.append(np.searchsorted(offsets, starts), len(offsets))
    cum_log_prob = lengths_to_offsets(lattice.log_prob.take(edges))
    return (
        Paths(
            texts,
            edges,
            offsets,
            bounds,
            np.diff(cum_log_prob[bounds]) / UNIT,
            popped["priority"],
        ),
        cum_log_prob,
    )


def _expand_siblings(
    lattice: Lattice,
    paths: Paths,
    cum_log_prob: np.ndarray,
    popped: np.ndarray,
    streams: np.ndarray,
    top_k: int,
) -> np.ndarray:
    """Return the hypotheses that branch off each path's newly sampled suffix and could rank in its text's ``top_k``."""
    cursor = np.searchsorted(paths.places, popped["place"] + (popped["parent"] >= 0))
    best = np.zeros(0, _HYPOTHESIS_DTYPE)
    threshold = np.full(len(streams), -np.inf)
    active_paths = np.arange(len(popped))
    chunk_size = 16
    base_log_prob = cum_log_prob[paths.bounds[:-1]]
    while len(active_paths):
        counts = np.minimum(
            paths.bounds[active_paths + 1] - cursor[active_paths], chunk_size
        )
        path = np.repeat(active_paths, counts)
        step = ranges(cursor[active_paths], counts)
        text, offset, path_edge = (
            paths.texts[path],
            paths.places[step],
            paths.edges[step],
        )
        first, end = (
            lattice.first_edge.take(lattice.source.take(path_edge) + shift)
            for shift in (0, 1)
        )
        step_idx = offsets_to_row_indices(lengths_to_offsets(end - first - 1))
        edge = ranges(first, end - first - 1)
        edge += edge >= path_edge.take(step_idx)

        log_prob = (
            (cum_log_prob[step] - base_log_prob[path]).take(step_idx)
            + lattice.log_prob.take(edge)
        ) / UNIT
        key = chain(
            (streams[text] + offset.view(np.uint64)).take(step_idx),
            lattice.piece.take(edge).astype(np.uint64),
        )
        untruncated = log_prob + _gumbel(key)
        candidates = np.flatnonzero(untruncated > threshold[text].take(step_idx))
        step_idx = step_idx[candidates]
        siblings = np.zeros(len(candidates), _HYPOTHESIS_DTYPE)
        siblings["text"], siblings["place"], siblings["edge"] = (
            text[step_idx],
            offset[step_idx],
            edge[candidates],
        )
        siblings["priority"] = -np.logaddexp(
            -paths.perturbed[path[step_idx]], -untruncated[candidates]
        )
        best = _prune_agenda(np.concatenate([best, siblings]), top_k)

        # Prefix probability never increases with length, so continue only where the k-th best could still be exceeded.
        best_bounds = find_run_offsets(best["text"])
        kth_best = best[best_bounds[1:][np.diff(best_bounds) == top_k] - 1]
        threshold[kth_best["text"]] = kth_best["priority"]
        cursor[active_paths] += counts
        upper_bound = (cum_log_prob[cursor] - base_log_prob) / UNIT + _MAX_NOISE
        active_paths = np.flatnonzero(
            (cursor < paths.bounds[1:]) & (upper_bound > threshold[paths.texts])
        )
        chunk_size += chunk_size // 2
    return best


def _prune_agenda(agenda: np.ndarray, top_k: int) -> np.ndarray:
    """Keep each text's ``top_k`` hypotheses, best first. The others cannot be popped before the search ends."""
    order = np.lexsort((-agenda["priority"], agenda["text"]))
    bounds = find_run_offsets(agenda["text"][order])
    return agenda[order[ranges(bounds[:-1], np.minimum(np.diff(bounds), top_k))]]
