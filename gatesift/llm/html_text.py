"""Main-text extraction from web pages using text-to-tag ratios (Weninger et al., "CETR", 2010).

Each line's ratio is its non-link character count divided by the number of tags since the previous line, or 0 if the
markup identifies it as boilerplate such as a menu or an advert. The ratios are Gaussian-smoothed and split into a
sparse and a dense cluster. The container with the most dense text locates the content. It and all other dense regions
under its parent, or in the same ``main``, are expanded to their enclosing elements to retain the headline and short
paragraphs at their edges. Landmark elements override the clustering: if a page has a single ``article`` that is not
just a teaser, only that article is extracted, in full.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gatesift.llm.batches import lengths_to_offsets, sanitize_text, with_arrow_columns
from gatesift.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    read_lines,
)

# Score multiplier for the container of the first dense line after the page's headline.
_HEADLINE_BONUS = 4


def extract_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add ``text`` by applying ``extract_main_text`` to the full ``html``, without a shuffle.

    A page that is null, empty or has no content gives empty text. Malformed markup is parsed on a best-effort basis,
    with no limit on length or nesting depth. Duplicate rows give identical results. An existing ``text`` column is
    replaced, other columns are kept, and empty input gives an empty result.
    """

    def extract_batch(documents: pa.Array) -> list:
        return [[extract_main_text(html, sigma) for html in documents.to_pylist()]]

    return with_arrow_columns(
        pages, sanitize_text("html"), extract_batch, {"text": pa.string()}
    )


def extract_main_text(html: str, sigma: float = 1.0) -> str:
    """Return the main text blocks in order, one per line, with character references decoded and whitespace collapsed.

    ``sigma`` is the smoothing width, in lines. If regions have equal amounts of dense text, the first is chosen.
    """
    lines, elements = read_lines(html)
    if not lines:
        return ""
    char_counts = np.array([line.plain_chars for line in lines])
    eligible = _eligible_line_mask(lines, elements, char_counts)
    ratios = np.log1p(
        char_counts * eligible / np.maximum(1, [line.tags for line in lines])
    )
    if not ratios.any():
        return ""
    smoothed = gaussian_smooth(ratios, sigma)
    dense = (ratios > 0) & (
        smoothed >= min(cluster_threshold(smoothed), smoothed[ratios > 0].max())
    )
    keep_mask = eligible & _content_region_mask(lines, elements, dense, eligible)
    return "\n".join(
        line.text
        for line, keep in zip(lines, keep_mask)
        if keep and not _is_link_list(line)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average, padding the edges with the first and last values."""
    kernel_offsets = np.arange(-int(3 * sigma), int(3 * sigma) + 1)
    kernel = np.exp(-0.5 * (kernel_offsets / sigma) ** 2)
    padded = values.take(
        np.arange(kernel_offsets[0], len(values) + kernel_offsets[-1]), mode="clip"
    )
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def cluster_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the two-cluster split with the least squared error.

    The lower centroid is fixed at 0, so a page that is all content is not split in two.
    """
    descending = np.sort(values)[::-1]
    return descending[
        np.argmax(np.cumsum(descending) ** 2 / np.arange(1, len(values) + 1))
    ]


def _covered_line_mask(elements: list[Element], num_lines: int) -> np.ndarray:
    """Return a mask of length ``num_lines`` marking the lines inside any of the elements."""
    deltas = [0] * (num_lines + 1)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.stop] -= 1
    return np.cumsum(deltas[:-1]) > 0


def _eligible_line_mask(
    lines: list[Line], elements: list[Element], char_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines not excluded by the page's boilerplate or landmark markup."""
    cum_chars = lengths_to_offsets(char_counts)
    cum_headlines = lengths_to_offsets([line.element.tag == "h1" for line in lines])

    def is_page_wrapper(element: Element) -> bool:
        """Check for an element that wraps most of the page, such as a ``form`` or a ``div.with-sidebar``."""
        has_headline = cum_headlines[element.stop] > cum_headlines[element.first]
        text_fraction = (cum_chars[element.stop] - cum_chars[element.first]) / max(
            1, cum_chars[-1]
        )
        return has_headline and text_fraction > 0.5 and element.tag != "header"

    boilerplate = [
        element
        for element in elements
        if element.furniture and not is_page_wrapper(element)
    ]
    article_headers = {
        element
        for element in boilerplate
        if element.tag == "header" and element.parent.tag == "article"
    }
    eligible = ~_covered_line_mask(
        [element for element in boilerplate if element not in article_headers],
        len(lines),
    )
    if article_headers:
        eligible &= ~_covered_line_mask(list(article_headers), len(lines)) | [
            line.element.tag in HEADING_TAGS for line in lines
        ]
    for landmark in ("main", "article"):
        in_landmark = eligible & _covered_line_mask(
            [element for element in elements if element.tag == landmark], len(lines)
        )
        only_teasers = (
            not np.diff(cum_headlines)[in_landmark].any()
            and 4 * char_counts[in_landmark].sum() < char_counts[eligible].sum()
        )
        if char_counts[in_landmark].any() and (landmark == "main" or not only_teasers):
            eligible = in_landmark
    return eligible


def _find_containers(elements: list[Element]) -> dict[Element, Element]:
    """Map each block element to the container of its own lines. A single-line ``div`` is treated as a paragraph."""
    containers = {elements[0]: elements[0]}
    for element in elements[1:]:
        is_multiline = element.stop - element.first > 1
        is_container = element.tag in CONTAINER_TAGS or (
            element.tag == "td" and is_multiline
        )
        containers[element] = element if is_container else containers[element.parent]
    paragraph_divs = (
        element
        for element in elements
        if element.tag == "div" and element.stop - element.first == 1
    )
    return containers | {
        element: containers[element.parent] for element in paragraph_divs
    }


def _content_region_mask(
    lines: list[Line], elements: list[Element], dense: np.ndarray, eligible: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines in the container with the most dense text, or in a nearby dense container."""
    containers = _find_containers(elements)
    scores = Counter()
    for idx in np.flatnonzero(dense):
        scores[containers[lines[idx].element]] += lines[idx].plain_chars
    headline_idx = next(
        (idx for idx in np.flatnonzero(eligible) if lines[idx].element.tag == "h1"),
        None,
    )
    body_start_idx = None
    if headline_idx is not None and dense[headline_idx + 1 :].any():
        body_start_idx = headline_idx + 1 + dense[headline_idx + 1 :].argmax()
        scores[containers[lines[body_start_idx].element]] *= _HEADLINE_BONUS
    ((best, _),) = scores.most_common(1)

    articles = _find_closest_by_tag("article", elements)
    scope = _find_closest_by_tag("main", elements)[best] or _find_non_wrapper_parent(
        articles[best] or best
    )
    in_scope = _covered_line_mask([scope], len(lines))
    dense_containers = {
        containers[lines[idx].element] for idx in np.flatnonzero(dense & in_scope)
    }
    # Ancestors of the best container also contain sparse regions, so they contribute only their own text.
    ancestors = {
        container
        for container in dense_containers
        if container.first <= best.first and best.stop <= container.stop
    }
    is_root = best.tag in ("html", "body")
    selected_containers = (
        dense_containers - ancestors
        if is_root
        else dense_containers - ancestors | {best}
    )
    ancestors.discard(best)
    directly_in_ancestor = in_scope & [
        containers[line.element] in ancestors for line in lines
    ]
    region_mask = _covered_line_mask(
        _find_article_parts(selected_containers, articles), len(lines)
    )
    region_mask |= directly_in_ancestor & (
        dense | [line.element.tag in PROSE_TAGS for line in lines]
    )
    if is_root:
        # No element delimits the content, so use the span of the dense lines plus the root container's own prose.
        directly_in_best = np.array(
            [containers[line.element] is best for line in lines]
        )
        prose_mask = directly_in_best & [
            line.element.tag in PROSE_TAGS for line in lines
        ]
        dense_indices = np.flatnonzero(
            dense & (prose_mask if (prose_mask & dense).sum() > 1 else directly_in_best)
        )
        region_mask |= prose_mask
        region_mask[dense_indices[0] : dense_indices[-1] + 1] = True
    if body_start_idx is not None and region_mask[body_start_idx]:
        region_mask[headline_idx] = True
    return region_mask


def _find_closest_by_tag(
    tag: str, elements: list[Element]
) -> dict[Element, Element | None]:
    """Map each element to its closest ancestor with the tag, including the element itself."""
    closest = {}
    for element in elements:
        closest[element] = (
            element if element.tag == tag else closest.get(element.parent)
        )
    return closest


def _find_non_wrapper_parent(element: Element) -> Element:
    """Return the element's parent, skipping wrappers that contain no additional lines."""
    ancestor = element
    while ancestor.parent and (ancestor.first, ancestor.stop) == (
        element.first,
        element.stop,
    ):
        ancestor = ancestor.parent
    return ancestor


def _find_article_parts(
    containers: set[Element], articles: dict[Element, Element | None]
) -> list[Element]:
    """Return each container's enclosing ``article``, or else the container and its siblings with matching markup."""
    parts, sibling_keys = [], set()
    for container in containers:
        is_generic = (
            not container.classes
            and container.tag != "section"
            and container.stop - container.first > 1
        )
        if articles[container] or is_generic:
            parts.append(articles[container] or container)
        else:
            sibling_keys.add((container.parent, container.tag, container.classes))
    return parts + [
        element
        for element in articles
        if (element.parent, element.tag, element.classes) in sibling_keys
    ]


def _is_link_list(line: Line) -> bool:
    return (
        line.link_chars > 2 * line.plain_chars
        and line.element.tag != "p"
        and line.element.tag not in HEADING_TAGS
    )
