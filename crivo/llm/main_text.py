"""Extract the main text of web pages by diffing each page against those with adjacent URLs on the same host.

Pages with adjacent paths usually share a template. Their lines are aligned by longest common subsequence, and shared
lines are removed. The lines unique to a page also help locate its article. Menus, adverts and comments that vary
between pages cannot be removed by diffing, so they are detected from their markup.
"""

from collections import Counter, defaultdict
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crivo.llm.alignment import longest_common_subsequence
from crivo.llm.arrays import decode_strings
from crivo.llm.batches import (
    Columns,
    iter_blocks,
    map_partitions,
    get_shuffle_partitions,
)
from crivo.llm.grouping import MAX_BLOCKS, assign_range_blocks
from crivo.llm.html_lines import HEADING_TAGS, Element, Line, Page, parse_page

# Captures the host and the rest of a URL, excluding the scheme, user info, port and fragment.
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:]*)(?::\d*)?([^#]*)"

# Minimum fraction of a page's unique prose an element needs to qualify as the article, for (in order) an explicitly
# marked element, an ancestor of the headline, and the element with the most prose in its direct paragraphs.
_MARKED_SHARE = 0.1
_HEADLINE_SHARE = 0.25
_UNMARKED_SHARE = 0.3
# Prose around the headline counts as an article above this many characters, regardless of page size.
_ARTICLE_CHARACTERS = 600
# A line shared by at least this many consecutive distinct articles is treated as a site-wide notice and removed.
_MIN_ARTICLES_PER_NOTICE = 3

_BLOCKS_PER_TASK = 8
_PAGES_IN_MEMORY = 1024
_RESULTS_PER_BATCH = 128


def extract_main_text(
    pages_df: DataFrame, block_bytes: int = 2 * 1024 * 1024
) -> DataFrame:
    """Return the integer ``page_id``, ``url``, main ``text`` and ``n_shared_lines`` for each row of ``pages_df``.

    The article text is extracted from the full ``html``, excluding menus, headers, footers, sidebars, notices, adverts,
    forms and comments. Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a blank line. Each page is compared with the nearest preceding and following pages on its host that are not
    duplicates of the same article, ordered by path and then id. ``n_shared_lines`` counts the lines that align with
    either neighbour. A shared line is kept only if it appears among the article's own paragraphs, and is dropped even
    then if the host has three or more articles in the range and all of them contain it.

    Pages are shuffled once, into URL ranges of about ``block_bytes``, so a large host is spread across many tasks.
    The search for a non-duplicate neighbour stops one page beyond the range. Null HTML produces empty text. Pages with
    no URL or no neighbour on the same host are extracted using markup alone. Rows with null or duplicate ids each
    produce an output row. Other columns are ignored, and empty input returns an empty result.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.lower(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    url_key = F.make_valid_utf8(F.concat_ws(" ", host, path))
    keyed_df = pages_df.select(
        F.col("page_id").cast("bigint"),
        "url",
        "html",
        F.concat_ws(" ", url_key, "page_id").alias("key"),
    )
    num_boundaries = min(
        (pages_df.agg(F.sum(F.octet_length("html"))).first()[0] or 0) // block_bytes,
        MAX_BLOCKS,
    )
    num_partitions = max(
        num_boundaries // _BLOCKS_PER_TASK,
        min(2 * num_boundaries + 1, get_shuffle_partitions(pages_df.sparkSession)),
    )
    partitioned_df = assign_range_blocks(
        keyed_df, "key", count=num_boundaries
    ).repartition(num_partitions, "block")
    sorted_df = partitioned_df.sortWithinPartitions("block", "place", "key")
    return map_partitions(
        sorted_df,
        "page_id bigint, url string, text string, n_shared_lines bigint",
        _extract_partition,
    )


def extract_article(
    page: Page,
    shared_indices: Iterable[Iterable[int]] = (),
    notices: Container[str] = (),
) -> str:
    """Extract the article text from a parsed page.

    ``shared_indices`` holds the indices of the lines shared with each neighbouring page. ``notices`` holds the line
    texts common to all surrounding pages.
    """
    shared_indices = list(shared_indices)
    match_counts = Counter(
        page.lines[idx] for indices in shared_indices for idx in indices
    )
    boilerplate = _find_boilerplate(page)
    content_lines = (line for line in page.lines if line.element not in boilerplate)
    lines = [
        line
        for line in content_lines
        if line.text not in notices or line.element.tag in HEADING_TAGS
    ]
    unique_lines = [line for line in lines if line.prose and not match_counts[line]]
    article, is_marked = _find_article(page, unique_lines)

    article_elements = {article}
    plain_elements = {article}
    for element in page.elements:
        if element.parent in article_elements:
            article_elements.add(element)
        if element.parent in plain_elements and not element.is_named:
            plain_elements.add(element)
    prose_slots = {
        line.element.slot for line in unique_lines if line.element in article_elements
    }
    prose_parents = {
        line.element.parent for line in unique_lines if line.element in article_elements
    }

    def is_article_line(line: Line) -> bool:
        element = line.element
        among_prose = element.slot in prose_slots or (
            element.tag in HEADING_TAGS and element.parent in prose_parents
        )
        if is_marked:
            signals = line.prose > 0, element in plain_elements, not match_counts[line]
            return among_prose or element.tag == "h1" or sum(signals) >= 2
        if match_counts[line]:
            return among_prose and match_counts[line] < len(shared_indices)
        return among_prose or line.prose > 0

    return "\n\n".join(
        line.text
        for line in lines
        if line.element in article_elements and is_article_line(line)
    )


@dataclass
class _PageRecord:
    """A parsed page and its task state. Pages are only compared within the same ``site``, a (block, host) pair."""

    page_id: int | None
    url: str | None
    site: object
    is_guest: bool
    page: Page
    shared: list[set[int]] = field(default_factory=list)


def _extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def iter_results() -> Iterator[tuple]:
        for _, records in groupby(
            _iter_page_records(batches), lambda record: record.site
        ):
            while site_records := list(islice(records, _PAGES_IN_MEMORY)):
                yield from _extract_site_articles(site_records)

    results = iter_results()
    while rows := list(islice(results, _RESULTS_PER_BATCH)):
        yield list(zip(*rows))


def _iter_page_records(batches: Iterator[pa.RecordBatch]) -> Iterator[_PageRecord]:
    for block in iter_blocks(batches):
        for row, html in zip(
            block.drop_columns("html").to_pylist(), decode_strings(block["html"])
        ):
            host = row["key"].partition(" ")[0]
            site = (row["block"], host) if host else object()
            yield _PageRecord(
                row["page_id"], row["url"], site, row["place"] != 0, parse_page(html)
            )


def _extract_site_articles(records: list[_PageRecord]) -> Iterator[tuple]:
    # Group consecutive duplicates of the same article into runs.
    runs = [records[:1]]
    for previous, current in pairwise(records):
        if not _is_same_article(
            previous.page, current.page, _align_lines(previous, current)
        ):
            runs.append([])
        runs[-1].append(current)
    for prev_run, next_run in pairwise(runs):
        for record in prev_run:
            record.shared.append(set(_align_lines(record, next_run[0])))
        for record in next_run:
            record.shared.append(set(_align_lines(prev_run[-1], record).values()))

    shared_texts = (
        {record.page.lines[idx].text for idx in indices}
        for record in records
        for indices in record.shared
    )
    notices = (
        set.intersection(*shared_texts)
        if len(runs) >= _MIN_ARTICLES_PER_NOTICE
        else set()
    )
    for record in records:
        if not record.is_guest:
            text = extract_article(record.page, record.shared, notices)
            yield record.page_id, record.url, text, len(set().union(*record.shared))


def _align_lines(left: _PageRecord, right: _PageRecord) -> dict[int, int]:
    return dict(
        longest_common_subsequence(
            *([line.text for line in record.page.lines] for record in (left, right))
        )
    )


def _is_same_article(left: Page, right: Page, alignment: dict[int, int]) -> bool:
    """Return whether two pages share their title and most of their prose, or one just extends the other."""
    sides = (left, set(alignment)), (right, set(alignment.values()))
    ratios = [_shared_prose_ratio(*side) for side in sides] if alignment else [0.0]
    if max(ratios) < 1:
        titles = [
            (
                page.title,
                *(line.text for line in page.lines if line.element.tag == "h1"),
            )
            for page, _ in sides
        ]
        return min(ratios) > 0.5 and any(titles[0]) and titles[0] == titles[1]
    # Rule out a template-only page: it has no headline, and the other page's article appears within the template
    # text or in different slots.
    page, shared_indices = sides[ratios.index(min(ratios))]
    boilerplate = _find_boilerplate(page)
    prose_elements = {
        idx: line.element
        for idx, line in enumerate(page.lines)
        if line.prose and line.element not in boilerplate
    }
    shared = prose_elements.keys() & shared_indices
    shared_slots = {prose_elements[idx].slot for idx in shared}
    last_shared = max(shared, default=-1)
    is_continuation = all(
        idx > last_shared and prose_elements[idx].slot in shared_slots
        for idx in prose_elements.keys() - shared
    )
    return is_continuation or any(prose_elements[idx].tag == "h1" for idx in shared)


def _shared_prose_ratio(page: Page, shared_indices: set[int]) -> float:
    """Return the fraction of a page's non-boilerplate prose that is in the lines at ``shared_indices``."""
    boilerplate = _find_boilerplate(page)
    prose_chars = [
        0 if line.element in boilerplate else line.prose for line in page.lines
    ]
    return sum(prose_chars[idx] for idx in shared_indices) / max(sum(prose_chars), 1)


def _sum_subtrees(
    page: Page, values: Iterable[tuple[Element, int]]
) -> Counter[Element]:
    """Sum the values over each element and its descendants."""
    totals: Counter[Element] = Counter()
    for element, value in values:
        totals[element] += value
    for element in reversed(page.elements[1:]):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements marked as boilerplate and their descendants.

    Markers are ignored on elements that wrap all the content, such as a page-wide form. Ambiguous markers are also
    ignored on elements that contain the only article or most of the prose. Headings in an article's header are kept.
    An article nested in a story (an article with a headline) is treated as a comment.
    """
    prose_chars = _sum_subtrees(
        page, ((line.element, line.prose) for line in page.lines)
    )
    main_counts = _sum_subtrees(
        page, ((element, 1) for element in page.elements if element.is_main)
    )
    headline_counts = _sum_subtrees(
        page, ((element, 1) for element in page.elements if element.tag == "h1")
    )
    article_counts = _sum_subtrees(
        page, ((element, 1) for element in page.elements if element.is_article)
    )
    total_prose = prose_chars[page.elements[0]]
    total_articles = article_counts[page.elements[0]]
    marked = set()
    for element in page.elements:
        if element.is_furniture or element.parent in marked:
            marked.add(element)
    has_story = any(
        element not in marked and (element.is_article or element.tag == "h1")
        for element in page.elements
    )

    def is_wrapper(element: Element) -> bool:
        if element.tag in ("aside", "footer", "header", "nav"):
            return element in main_counts
        ratio = prose_chars[element] / max(total_prose, 1)
        if (
            element.is_doubtful
            and not has_story
            and (ratio > 0.5 or article_counts[element] == total_articles == 1)
        ):
            return True
        return (
            element in main_counts
            or (element in headline_counts and ratio > 0.5)
            or (element.tag == "form" and ratio > 0.9)
        )

    boilerplate = set()
    in_article = set()
    in_story = set()
    article_headers = set()
    for element in page.elements:
        if element.is_article or element.is_main or element.parent in in_article:
            in_article.add(element)
        if element.parent in article_headers and element.tag in HEADING_TAGS:
            continue
        is_comment = (
            element.tag == "article"
            and element.parent in in_story
            and element not in headline_counts
        )
        if (
            element.tag == "article" and element in headline_counts
        ) or element.parent in in_story:
            in_story.add(element)
        if element.parent in boilerplate or is_comment:
            boilerplate.add(element)
        elif element.is_furniture and not is_wrapper(element):
            boilerplate.add(element)
            if element.parent in in_article and (
                element.tag == "header" or element in headline_counts
            ):
                article_headers.add(element)
    return boilerplate


def _find_article(page: Page, unique_lines: list[Line]) -> tuple[Element, bool]:
    """Return the article's container element, based on ``unique_lines``, and whether it is marked up as an article."""
    root = page.elements[0]
    prose_chars = _sum_subtrees(
        page, ((line.element, line.prose) for line in unique_lines)
    )
    headlines = [line for line in unique_lines if line.element.tag == "h1"]
    headline_counts = _sum_subtrees(page, ((line.element, 1) for line in headlines))
    candidates = [
        element
        for element in prose_chars
        if element in headline_counts
        or prose_chars[element] >= _MARKED_SHARE * prose_chars[root]
    ]
    if articles := [element for element in candidates if element.is_article]:
        return (
            max(
                articles,
                key=lambda element: (element in headline_counts, prose_chars[element]),
            ),
            True,
        )
    if main_elements := [element for element in candidates if element.is_main]:
        return max(main_elements, key=prose_chars.get), False
    if headlines:
        element, headline_chars = headlines[0].element, headlines[0].prose
        threshold = min(
            _HEADLINE_SHARE * (prose_chars[root] - headline_chars), _ARTICLE_CHARACTERS
        )
        while element.parent and prose_chars[element] - headline_chars <= threshold:
            element = element.parent
        return element, False
    return _find_densest_element(page, unique_lines), False


def _find_densest_element(page: Page, unique_lines: list[Line]) -> Element:
    """Find the element with the most prose in its direct paragraphs.

    Walks up the tree from there until the element contains every unique line with the same dominant ``slot``.
    """
    line_counts = Counter(line.element for line in page.lines)
    prose_by_container: dict[Element, Counter[int]] = defaultdict(Counter)
    for line in unique_lines:
        container = (
            line.element
            if line_counts[line.element] > 1
            else line.element.parent or line.element
        )
        prose_by_container[container][line.element.slot] += line.prose
    element = max(
        prose_by_container,
        key=lambda container: prose_by_container[container].total(),
        default=None,
    )
    if element is None or prose_by_container[element].total() < _UNMARKED_SHARE * sum(
        line.prose for line in unique_lines
    ):
        return page.elements[0]
    ((slot, _),) = prose_by_container[element].most_common(1)
    same_slot_counts = _sum_subtrees(
        page, ((line.element, 1) for line in unique_lines if line.element.slot == slot)
    )
    while same_slot_counts[element] < same_slot_counts[page.elements[0]]:
        element = element.parent
    return element
