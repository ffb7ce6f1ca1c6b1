"""Main text extraction from web pages, using two-pass block classification similar to jusText.

The first pass classifies each block independently by link density, length and stop-word density.
The second propagates labels to ambiguous blocks from their nearest good or bad neighbours. Both
passes use the markup: blocks marked as boilerplate start out bad, and if a page marks its article,
the rules are applied inside it and its boundaries count as good neighbours. Otherwise, the article
element is inferred from the headline and the prose found by the first pass.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from bookvalue.llm.corpus import text_bytes
from bookvalue.llm.html_blocks import IN_ARTICLE, IN_CONTENT, TextBlock, parse_blocks

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he in is it not of on or she that the they "
    "this to was we were which will with you "
    "als auch auf aus bei das dem den der des die ein eine er es für im ist mit nach nicht sich "
    "sie sind und von war wird zu "
    "à au avec ce dans de du elle en est et il la le les ne par pas plus pour que qui se sont sur "
    "un une "
    "al como con del el las lo los más no para pero por su sus una y".split()
)

# Headings that start a comments section, in the same languages.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*((readers?'? |user )?comments?|leave a (comment|reply)|\d (responses?|repl(y|ies))"
    r"|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
_COPYRIGHT_PATTERN = re.compile(r"©|copyright (©|\(c\)|\d{4})", re.IGNORECASE)

GOOD = "good"
NEAR_GOOD = "near good"
SHORT = "short"
BAD = "bad"
# Boilerplate inside an article, such as an ad: dropped, but ignored during label propagation.
_INSERT = "insert"
_PAGE_BATCH_SIZE = 256


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds.

    Lengths are in characters; densities are fractions of a block's characters or words.
    """

    max_link_density: float = 0.5
    short_length: int = 70
    long_length: int = 200
    low_stop_word_density: float = 0.15
    high_stop_word_density: float = 0.25
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract each row's main text from ``html``, as ``page_id``, ``url``, ``text``, ``n_chars``.

    The text consists of the good blocks in page order, joined by single spaces. It is empty if
    there are none or ``html`` is null. Malformed markup is parsed on a best-effort basis. Ids and
    URLs are only passed through, so they may be null or duplicated. No shuffle is needed.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAGE_BATCH_SIZE):
                chunk = batch.slice(start, _PAGE_BATCH_SIZE)
                html_pages = (
                    page.decode(errors="replace") for page in chunk["html"].to_pylist()
                )
                texts = pa.array(
                    [extract_page_text(page, rules) for page in html_pages], pa.string()
                )
                yield chunk.drop_columns("html").append_column("text", texts)

    input_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_bytes("html").alias("html"),
    )
    extracted = input_df.mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the main text of a single page."""
    blocks = _mark_comments_as_boilerplate(
        _unmark_article_wrappers(parse_blocks(html)), rules
    )
    if article := _find_marked_article(blocks, rules):
        blocks, labels = article, [
            classify_block(block, rules, in_article=True) for block in article
        ]
        labels = propagate_labels(labels, edge=GOOD)
    else:
        labels = _relabel_around_story(
            blocks, [classify_block(block, rules) for block in blocks], rules
        )
        labels = propagate_labels(labels, [block.kinship for block in blocks[1:]])
    return " ".join(block.text for block, label in zip(blocks, labels) if label == GOOD)


def classify_block(
    block: TextBlock, rules: BlockRules, in_article: bool = False
) -> str:
    """Classify a block independently of its neighbours (the first pass).

    Inside a marked article, low stop-word density makes a block near-good rather than bad.
    """
    if block.furniture or (not in_article and _COPYRIGHT_PATTERN.match(block.text)):
        return BAD
    if block.link_density > rules.max_link_density:
        return NEAR_GOOD if in_article and block.is_headline else BAD
    is_likely_content = in_article or block.is_headline
    if len(block.text) < rules.short_length:
        return NEAR_GOOD if is_likely_content else SHORT
    words = block.text.lower().split()
    density = sum(
        word.strip(string.punctuation) in rules.stop_words for word in words
    ) / len(words)
    if density >= rules.high_stop_word_density and len(block.text) > rules.long_length:
        return GOOD
    return (
        NEAR_GOOD
        if is_likely_content or density >= rules.low_stop_word_density
        else BAD
    )


def propagate_labels(
    labels: list[str], shared_depths: Sequence[int] = (), edge: str = BAD
) -> list[str]:
    """Resolve all ambiguous labels from neighbouring blocks (the second pass).

    Near-good blocks, and then short ones, take the label of the good or bad neighbour that is
    closer in the DOM tree. ``shared_depths`` holds the number of ancestors shared by consecutive
    blocks, and ``edge`` is the label assumed beyond both ends. If equally close neighbours
    disagree, a near-good block becomes good and a short one bad. If the page has no good block to
    propagate from, its near-good blocks are promoted to good.
    """
    if GOOD not in (edge, *labels):
        labels = [GOOD if label == NEAR_GOOD else label for label in labels]
    edge_depth = min(shared_depths, default=0)
    shared_depths = (
        [edge_depth, *shared_depths, edge_depth]
        if shared_depths
        else [0] * (len(labels) + 1)
    )
    for ambiguous, on_tie in ((NEAR_GOOD, GOOD), (SHORT, BAD)):
        before = _find_previous_decided(labels, shared_depths, edge)
        after = _find_previous_decided(labels[::-1], shared_depths[::-1], edge)[::-1]
        nearest = (
            max(
                neighbours, key=lambda neighbour: (neighbour[0], neighbour[1] == on_tie)
            )[1]
            for neighbours in zip(before, after)
        )
        labels = [
            inherited if label == ambiguous else label
            for label, inherited in zip(labels, nearest)
        ]
    return labels


def _find_previous_decided(
    labels: list[str], shared_depths: list[int], edge: str
) -> list[tuple[int, str]]:
    """Return, for each block, the shared depth and label of the last good or bad block before it."""
    neighbours = []
    min_depth = math.inf
    last_label = edge
    for label, depth in zip(labels, shared_depths):
        min_depth = min(min_depth, depth)
        neighbours.append((min_depth, last_label))
        if label in (GOOD, BAD):
            min_depth, last_label = math.inf, label
    return neighbours


def _unmark_article_wrappers(blocks: list[TextBlock]) -> list[TextBlock]:
    """Discount boilerplate elements that wrap the article's headline, such as a page-wide form."""
    headlines = (
        block for block in blocks if block.is_headline and block.marking == IN_ARTICLE
    )
    n_wrappers = min((block.furniture for block in headlines), default=0)
    return [
        block._replace(furniture=max(block.furniture - n_wrappers, 0))
        for block in blocks
    ]


def _mark_comments_as_boilerplate(
    blocks: list[TextBlock], rules: BlockRules
) -> list[TextBlock]:
    """Mark a section as boilerplate if it follows body text and has a heading like "3 Comments".

    The section ends with its enclosing element, at a headline, or at a heading of the same or
    higher rank in the same container.
    """
    marked = []
    seen_body_text = False
    comments_heading = None
    depth = 0
    for block, next_block in zip(blocks, [*blocks[1:], None]):
        if comments_heading:
            is_peer = (
                block.box == comments_heading.box
                and 0 < block.heading_level <= comments_heading.heading_level
            )
            if block.kinship < depth or block.is_headline or is_peer:
                comments_heading = None
        if block.is_headline:
            seen_body_text = False
        elif len(block.text) >= rules.short_length:
            seen_body_text = seen_body_text or not block.furniture
        elif (
            seen_body_text
            and block.heading_level
            and _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
        ):
            comments_heading = block
            depth = next_block.kinship if next_block else 0
        marked.append(
            block._replace(furniture=block.furniture + 1) if comments_heading else block
        )
    return marked


def _relabel_around_story(
    blocks: list[TextBlock], labels: list[str], rules: BlockRules
) -> list[str]:
    """Revise the first-pass labels for a page that does not mark its article.

    The inferred article's paragraphs are labelled good, and other blocks between its headline and
    its last paragraph are classified as in a marked article. If there is a headline, everything
    outside the element that encloses the headline and paragraphs is labelled bad.
    """
    paragraphs = _find_story_paragraphs(blocks, labels, rules)
    if not paragraphs:
        return labels
    headlines = _find_headlines(blocks[: min(paragraphs)])
    first = start = max(headlines, default=min(paragraphs))
    last = end = max(paragraphs)
    if headlines:
        depth = min(block.kinship for block in blocks[first + 1 : last + 1])
        while start > 0 and blocks[start].kinship >= depth:
            start -= 1
        while end + 1 < len(blocks) and blocks[end + 1].kinship >= depth:
            end += 1

    def relabel(i: int, block: TextBlock) -> str:
        if not start <= i <= end:
            return BAD if headlines else labels[i]
        if block.furniture:
            return _INSERT if i > first else BAD
        if i in paragraphs:
            return GOOD
        return (
            classify_block(block, rules, in_article=True)
            if first <= i <= last
            else labels[i]
        )

    return [relabel(i, block) for i, block in enumerate(blocks)]


def _find_story_paragraphs(
    blocks: list[TextBlock], labels: list[str], rules: BlockRules
) -> set[int]:
    """Return the indices of body text blocks in the container with the most prose and its series.

    Blocks before the first headline are ignored.
    """
    search_range = range(min(_find_headlines(blocks), default=0), len(blocks))
    candidates = [
        i
        for i in search_range
        if len(blocks[i].text) >= rules.short_length
        and blocks[i].link_density <= rules.max_link_density
        and not (blocks[i].furniture or blocks[i].heading_level)
        and not _COPYRIGHT_PATTERN.match(blocks[i].text)
    ]
    prose_lengths = Counter()
    for i in candidates:
        prose_lengths[blocks[i].box] += len(blocks[i].text) * (labels[i] != BAD)
    if not prose_lengths.total():
        return set()
    series = max(prose_lengths, key=prose_lengths.get).series
    return {i for i in candidates if blocks[i].box.series == series}


def _find_headlines(blocks: list[TextBlock]) -> list[int]:
    return [
        i for i, block in enumerate(blocks) if block.is_headline and not block.furniture
    ]


def _find_marked_article(blocks: list[TextBlock], rules: BlockRules) -> list[TextBlock]:
    """Return the blocks marked up as the article, unless they look like teasers.

    They count as teasers if they have no headline and there is more than twice as much good text
    outside them.
    """
    for marking in (IN_ARTICLE, IN_CONTENT):
        inside = [
            block
            for block in blocks
            if block.marking >= marking and not block.furniture
        ]
        outside = (block for block in blocks if block.marking < marking)
        outside_length = sum(
            len(block.text) for block in outside if classify_block(block, rules) == GOOD
        )
        inside_length = sum(len(block.text) for block in inside)
        if inside and (
            any(block.is_headline for block in inside)
            or 2 * inside_length >= outside_length
        ):
            return inside
    return []
