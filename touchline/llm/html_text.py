"""Extracts the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han 2010).

Each line's text-to-tag ratio is smoothed with a Gaussian kernel, and the smoothed values are split into two
clusters to separate dense regions from sparse ones. Links and boilerplate count as markup rather than text.

Dense regions determine which container holds the article. They also resolve the ambiguous cases within it:
link-dense lines, and blocks whose names suggest boilerplate. Short paragraphs and headings in the article are kept.
Explicitly marked boilerplate is removed regardless of density, since a long comment is as dense as any article.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from touchline.llm.arrays import lengths_to_offsets, find_run_offsets
from touchline.llm.html_lines import (
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    parse_lines,
)
from touchline.llm.tables import spread

SMOOTHING_LINES = 1.0

# Cap on characters per tag. A line at this ratio is clearly prose, so higher values add no signal.
PROSE_RATIO = 200

# Score multiplier for text inside an article or main element, applied again for text directly below the title.
SEMANTIC_TAG_WEIGHT = 4

# Ratio multiplier for blocks whose names suggest boilerplate.
SUSPECTED_BOILERPLATE_WEIGHT = 0.5

_SEMANTIC_TAGS = ("article", "main")
_CELL_TAGS = ("td", "th")
_ARTICLE_HEAD = re.compile(r"(?:article|entry|post|story)[-_]*head", re.IGNORECASE)

# Patterns for headings of sections that follow the article, and for ad labels and copyright notices.
_APPENDIX_HEADING = re.compile(
    r"(?:(?:\d+ |readers?'? |user )?comments|\d+ (?:comment|responses?|repl(?:y|ies))|leave a (?:comment|reply)"
    r"|related (?:articles|links|posts|stories)|share this)(?: \(\d+\))?:?",
    re.IGNORECASE,
)
_LABEL = re.compile("advertisement|sponsored(?: content| links)?|©.*", re.IGNORECASE)


def extract_main_text(pages: DataFrame, sigma: float = SMOOTHING_LINES) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column containing each page's :func:`main_text`.

    Pages that are null, empty or have no content yield an empty string. All rows are preserved, including
    duplicates, as are all other columns except an existing ``text``, which is overwritten. Long pages are not
    truncated. Empty input returns no rows.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            decoded_pages = (
                (page.as_py() or b"").decode(errors="replace") for page in batch
            )
            yield pa.array(
                [main_text(html, sigma) for html in decoded_pages], pa.string()
            )

    return (
        spread(pages)
        .withColumn("text", extract(col("html").cast("binary")))
        .drop("html")
    )


def main_text(html: str, sigma: float = SMOOTHING_LINES) -> str:
    """Return a page's article text, one block per line, with HTML entities decoded and whitespace collapsed."""
    lines, elements = parse_lines(html)
    if not lines:
        return ""
    char_counts = np.array([len(line.text) - line.link_chars for line in lines])
    blocks = [elements[line.element] for line in lines]
    eligible = ~_flag_boilerplate(lines, elements, char_counts)[
        [line.element for line in lines]
    ]
    eligible &= [
        elements[line.element].tag in PROSE_TAGS or not _LABEL.fullmatch(line.text)
        for line in lines
    ]
    is_link_dense = _flag_link_dense_lines(lines, elements) & eligible
    suspect_ids = np.array([block.doubted for block in blocks])
    eligible &= ~_flag_appendix_lines(lines, elements, eligible & ~is_link_dense)

    weights = (
        eligible
        * ~is_link_dense
        * np.where(suspect_ids, SUSPECTED_BOILERPLATE_WEIGHT, 1)
    )
    ratios = np.log1p(
        weights
        * np.minimum(
            char_counts / np.maximum([line.tags for line in lines], 1), PROSE_RATIO
        )
    )
    smoothed = smooth(ratios, sigma)
    in_dense_region = smoothed >= cluster_threshold(smoothed)
    is_dense = in_dense_region & (ratios > 0)
    if not is_dense.any():
        return ""
    # Keep suspected boilerplate only if one of its lines is dense before smoothing, and keep a run of
    # link-dense lines only if it lies entirely within a dense region.
    has_dense_line = (
        np.bincount(
            suspect_ids, is_dense & (2 * ratios >= smoothed[in_dense_region].mean())
        )
        > 0
    )
    run_offsets = find_run_offsets(is_link_dense)
    in_dense_text = in_dense_region & [
        block.tag in PROSE_TAGS or block.tag in _CELL_TAGS for block in blocks
    ]
    is_embedded = np.logical_and.reduceat(in_dense_text, run_offsets[:-1]).repeat(
        np.diff(run_offsets)
    )
    eligible &= (has_dense_line[suspect_ids] | (suspect_ids == 0)) & (
        is_embedded | ~is_link_dense
    )
    title_lines = [
        i for i, block in enumerate(blocks) if block.tag == "h1" and eligible[i]
    ]
    return "\n".join(
        lines[i].text
        for i in _find_content_region(
            lines, elements, char_counts * is_dense, title_lines
        )
        if eligible[i]
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian moving average, padding both ends with the edge values."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    padded = values.take(np.arange(-radius, len(values) + radius), mode="clip")
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the two-way split that minimizes within-cluster variance.

    The lower centroid is fixed at zero, so a page containing only prose forms a single cluster.
    """
    descending = np.sort(values)[::-1]
    return descending[
        (np.cumsum(descending) ** 2 / np.arange(1, len(values) + 1)).argmax()
    ]


def _find_enclosing(elements: list[Element], tags: tuple[str, ...]) -> np.ndarray:
    """Return the index of each element's nearest ancestor-or-self with a tag or role in ``tags``, or 0 if none."""
    enclosing = [0]
    for index, element in enumerate(elements[1:], 1):
        enclosing.append(
            index
            if element.tag in tags or element.role in tags
            else enclosing[element.parent]
        )
    return np.array(enclosing)


def _propagate_to_ancestors(elements: list[Element], flags: list[bool]) -> list[bool]:
    """Return whether each element is flagged or has a flagged descendant."""
    flags = list(flags)
    for index in range(len(elements) - 1, 0, -1):
        flags[elements[index].parent] |= flags[index]
    return flags


def _flag_boilerplate(
    lines: list[Line], elements: list[Element], char_counts: np.ndarray
) -> np.ndarray:
    """Flag elements inside boilerplate or a reply.

    A reply is an untitled article inside a titled one that has more paragraph text than its nested articles
    do on average. Headings in an article's own header are exempt. So are wrappers, such as a form around the
    whole page, that contain either the main element or both the title and most of the text.
    """
    char_offsets = lengths_to_offsets(char_counts)
    block_ids = [line.element for line in lines]
    semantic_ids = _find_enclosing(elements, _SEMANTIC_TAGS)
    article_ids = _find_enclosing(elements, ("article",))
    article_chars = np.bincount(
        article_ids[block_ids],
        char_counts * [elements[i].tag == "p" for i in block_ids],
        len(elements),
    )
    articles = np.flatnonzero(article_ids == np.arange(len(elements)))[1:]
    parent_articles = article_ids[[elements[index].parent for index in articles]]
    mean_nested_chars = np.bincount(
        parent_articles,
        article_chars[articles] / np.bincount(parent_articles)[parent_articles],
        len(elements),
    )
    has_title = _propagate_to_ancestors(
        elements, [element.tag == "h1" for element in elements]
    )
    misclassified_id = _find_misclassified_content(lines, elements, char_counts)
    has_main = _propagate_to_ancestors(
        elements,
        [
            "main" in (e.tag, e.role) or i == misclassified_id
            for i, e in enumerate(elements)
        ],
    )
    in_boilerplate, in_header = [False], [False]
    for index, element in enumerate(elements[1:], 1):
        is_article_header = _is_header(element) and bool(
            semantic_ids[index] or _ARTICLE_HEAD.search(element.classes)
        )
        has_most_text = (
            2 * (char_offsets[element.end_line] - char_offsets[element.first_line])
            > char_offsets[-1]
        )
        is_wrapper = has_main[index] or (
            has_title[index] and has_most_text and element.tag != "header"
        )
        parent_article = (
            article_ids[element.parent]
            if article_ids[index] == index and not has_title[index]
            else 0
        )
        is_reply = bool(
            parent_article
            and has_title[parent_article]
            and article_chars[parent_article] > mean_nested_chars[parent_article]
        )
        in_boilerplate.append(
            in_boilerplate[element.parent]
            or is_reply
            or (element.furniture and not is_article_header and not is_wrapper)
        )
        in_header.append(
            in_header[element.parent] or (is_article_header and not is_wrapper)
        )
    return np.array(in_boilerplate) | (
        np.array(in_header) & [element.tag not in HEADING_TAGS for element in elements]
    )


def _is_header(element: Element) -> bool:
    return element.furniture and "head" in f"{element.tag} {element.classes}".lower()


def _find_misclassified_content(
    lines: list[Line], elements: list[Element], char_counts: np.ndarray
) -> int:
    """Return the index of a content element misclassified as boilerplate, or 0 if there is none.

    Such an element contains the page's only title and more text than is found outside boilerplate.
    A class such as "comments-open" on the article can cause this.
    """
    boilerplate_ids = [0]
    for index, element in enumerate(elements[1:], 1):
        boilerplate_ids.append(
            index if element.furniture else boilerplate_ids[element.parent]
        )
    element_chars = np.bincount(
        [boilerplate_ids[line.element] for line in lines], char_counts, len(elements)
    )
    candidates = {
        boilerplate_ids[line.element]
        for line in lines
        if elements[line.element].tag == "h1" and not line.link_chars
    }
    candidates = [
        i
        for i in candidates
        if elements[i].tag not in BOILERPLATE_TAGS - {"form"}
        and not _is_header(elements[i])
    ]
    return (
        candidates[0]
        if len(candidates) == 1 and element_chars[candidates[0]] > element_chars[0]
        else 0
    )


def _flag_appendix_lines(
    lines: list[Line], elements: list[Element], eligible: np.ndarray
) -> np.ndarray:
    """Flag lines under a heading such as "Comments", unless a regular section of equal or higher rank follows."""
    is_appendix = np.zeros(len(lines), bool)
    next_section = {}
    for i in np.flatnonzero(eligible)[:0:-1].tolist():
        block = elements[lines[i].element]
        if block.tag not in HEADING_TAGS:
            continue
        end = elements[block.parent].end_line
        if block.tag == "h1" or not _APPENDIX_HEADING.fullmatch(lines[i].text):
            next_section[block.tag] = i
        elif all(
            start >= end or is_appendix[start]
            for tag, start in next_section.items()
            if tag <= block.tag
        ):
            is_appendix[i:end] = True
    return is_appendix


def _find_content_region(
    lines: list[Line],
    elements: list[Element],
    weights: np.ndarray,
    title_lines: list[int],
) -> Sequence[int]:
    """Return the line indices of the highest-scoring container, expanded to the article it belongs to."""
    element_containers = [0]
    semantic_ids = _find_enclosing(elements, _SEMANTIC_TAGS)
    for index, element in enumerate(elements[1:], 1):
        is_paragraph = (
            element.tag in PROSE_TAGS
            or element.block != index
            or element.end_line - element.first_line < 2
        )
        element_containers.append(
            index
            if semantic_ids[index] == index or not is_paragraph
            else element_containers[element.parent]
        )
    blocks = [elements[line.element] for line in lines]
    line_containers = np.array(element_containers)[[line.element for line in lines]]
    follows_title = np.zeros(len(elements), int)
    body_lines = np.flatnonzero(
        weights * [block.tag not in HEADING_TAGS for block in blocks]
    )
    for title in (title for title in title_lines if not lines[title].link_chars):
        follows_title[
            line_containers[body_lines[body_lines.searchsorted(title) :][:1]]
        ] = 1
    best_id = int(
        (
            np.bincount(line_containers, weights, len(elements))
            * SEMANTIC_TAG_WEIGHT ** (follows_title + (semantic_ids > 0))
        ).argmax()
    )
    if semantic_ids[best_id]:
        return _select_semantic_article(
            blocks, elements, semantic_ids, weights, best_id, title_lines
        )
    return _infer_article(
        blocks, elements, line_containers, weights, best_id, title_lines
    )


def _select_semantic_article(
    blocks: list[Element],
    elements: list[Element],
    marked: np.ndarray,
    weights: np.ndarray,
    best_id: int,
    title_lines: list[int],
) -> Sequence[int]:
    """Return the line indices of the article or main element enclosing the highest-scoring container.

    Dense siblings with the same structure are included. An untitled article expands to the titled article
    enclosing it, or takes the preceding title in the main element.
    """

    def get_signature(element: Element) -> tuple:
        return (
            element.parent,
            element.tag,
            element.classes,
            blocks[element.first_line].tag,
        )

    article = elements[marked[best_id]]
    prefix_sums = lengths_to_offsets(weights)
    siblings = (
        e
        for e in elements[1:]
        if prefix_sums[e.end_line] > prefix_sums[e.first_line]
        and get_signature(e) == get_signature(article)
    )
    article_lines = [
        i for sibling in siblings for i in range(sibling.first_line, sibling.end_line)
    ]
    ancestor = elements[marked[article.parent]]
    preceding_titles = [
        i for i in title_lines if ancestor.first_line <= i < article_lines[0]
    ]
    if (
        not marked[article.parent]
        or not preceding_titles
        or not set(article_lines).isdisjoint(title_lines)
    ):
        return article_lines
    if "article" in (ancestor.tag, ancestor.role):
        return range(ancestor.first_line, ancestor.end_line)
    return (
        article_lines
        if blocks[article_lines[0]].tag in HEADING_TAGS
        else [preceding_titles[-1], *article_lines]
    )


def _infer_article(
    blocks: list[Element],
    elements: list[Element],
    line_containers: np.ndarray,
    weights: np.ndarray,
    best_id: int,
    title_lines: list[int],
) -> list[int]:
    """Return the line indices spanning the best container's dense lines and surrounding prose, from the title on.

    Containers with the same structure are treated as further parts of the article if they have a class,
    are sections, or share the title's container.
    """
    path_to_id, path_ids = {}, [0]
    for element in elements[1:]:
        path_ids.append(
            path_to_id.setdefault(
                (path_ids[element.parent], element.tag, element.classes),
                len(path_to_id) + 1,
            )
        )
    best = elements[best_id]
    is_prose = np.array([block.tag in PROSE_TAGS for block in blocks])
    include_similar = (
        best.classes
        or best.tag == "section"
        or (best.parent and best.parent in line_containers[title_lines])
    )
    weights = weights * (
        np.array(path_ids)[line_containers] == path_ids[best_id]
        if include_similar
        else line_containers == best_id
    )
    dense_lines = np.flatnonzero(
        weights * is_prose if 2 * weights[is_prose].sum() > weights.sum() else weights
    )
    content_signatures = {(blocks[i].tag, blocks[i].classes) for i in dense_lines}

    def is_continuation(line: int, boundary: int) -> bool:
        block = blocks[line]
        same_container = line_containers[line] == line_containers[boundary]
        is_cell = (
            block.tag in _CELL_TAGS and line_containers[boundary] and not same_container
        )
        return is_cell or (
            same_container
            and (
                block.tag in PROSE_TAGS
                or (block.tag, block.classes) in content_signatures
            )
        )

    first, last = int(dense_lines[0]), int(dense_lines[-1])
    first = min(
        i
        for i in range(elements[line_containers[first]].first_line, first + 1)
        if is_continuation(i, first)
    )
    last = max(
        i
        for i in range(last, elements[line_containers[last]].end_line)
        if is_continuation(i, last)
    )
    while last > dense_lines[0] and blocks[last].tag in HEADING_TAGS:
        last -= 1
    median_line = np.searchsorted(np.cumsum(weights), weights.sum() / 2)
    # Include a preceding title if its container extends to the article, regardless of intervening blocks.
    title = [
        i
        for i in title_lines
        if i <= median_line and elements[line_containers[i]].end_line >= first
    ][-1:]
    return sorted({*title, *range(max([first, *title]), last + 1)})


def _flag_link_dense_lines(lines: list[Line], elements: list[Element]) -> np.ndarray:
    """Flag lines that are mostly link text. For list items and cells, the parent list or row must be too.

    A paragraph or heading must consist almost entirely of links and must not end in sentence punctuation.
    """
    cumulative_link_excess = lengths_to_offsets(
        [2 * line.link_chars - len(line.text) for line in lines]
    )

    def is_link_dense(line: Line) -> bool:
        block = elements[line.element]
        if block.tag == "p" or block.tag in HEADING_TAGS:
            return (
                line.tags > 3
                and 4 * line.link_chars > 3 * len(line.text)
                and line.text[-1] not in ".!?。"
            )
        parent = elements[block.parent]
        parent_is_text = (
            block.tag in ("li", *_CELL_TAGS)
            and cumulative_link_excess[parent.end_line]
            <= cumulative_link_excess[parent.first_line]
        )
        return 2 * line.link_chars > len(line.text) and not parent_is_text

    return np.array([line.link_chars > 0 and is_link_dense(line) for line in lines])
