"""Main text extraction from web pages, using a wrapper (page template) inferred from all pages of each host."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.html_tokens import BOILERPLATE_MARKER, tokenize_page
from tidemark.llm.joins import lookup_join
from tidemark.llm.text import sanitize_text
from tidemark.llm.wrappers import TEXT_LABEL, Term, align, generalise, page_to_wrapper
from tidemark.session import materialize

_WRAPPER_SCHEMA = pa.schema({"host": pa.string(), "wrapper": pa.string()})
_HOSTS_PER_BATCH = 1000
_MERGE_SALT_BUCKETS = 256

# Layout-only tags, and tags that hint at the location of the article.
_CONTAINER_TAGS = frozenset("article center div main section table tbody td tr".split())
_CONTENT_HINT_TAGS = frozenset(("article", "main", "h1"))
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_DOMINANT_SHARE = 0.5
_HINTED_SHARE = 0.3
_MIN_TEMPLATE_PAGES = 3


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without user info or port, or an empty string if the URL is null or has no host."""
    return F.lower(
        F.regexp_extract(
            sanitize_text(url), r"^\s*(?:[^:/?#]+:)?//(?:[^/?#]*@)?([^/?#:]*)", 1
        )
    )


def infer_wrappers(
    pages_df: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` from all its pages, serialized as JSON for ``Term.from_json``.

    Pages are not shuffled. Each task builds partial wrappers from its own partition, and these are merged in a
    two-stage salted aggregation, so even a host with a third of all pages does not cause task skew.
    """

    def build_partial_wrappers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, Term] = {}
        for batch in batches:
            for host, markup in zip(
                batch["host"].to_pylist(), batch["html"], strict=True
            ):
                page_wrapper = page_to_wrapper(*tokenize_page(markup.as_py()))
                wrappers[host] = (
                    generalise(wrappers[host], page_wrapper)
                    if host in wrappers
                    else page_wrapper
                )
                if len(wrappers) == _HOSTS_PER_BATCH:
                    yield _to_record_batch(wrappers)
                    wrappers = {}
        yield _to_record_batch(wrappers)

    def merge_wrappers(host_group: pa.Table) -> pa.Table:
        wrapper = reduce(
            generalise, map(Term.from_json, sorted(host_group["wrapper"].to_pylist()))
        )
        return pa.table(_to_record_batch({host_group["host"][0].as_py(): wrapper}))

    schema = "host string, wrapper string"
    host_pages_df = pages_df.select(
        extract_host(url_col).alias("host"), sanitize_text(html_col).alias("html")
    ).where("host != ''")
    partial_df = host_pages_df.mapInArrow(build_partial_wrappers, schema).withColumn(
        "salt", F.spark_partition_id() % _MERGE_SALT_BUCKETS
    )
    merged_df = partial_df.groupBy("host", "salt").applyInArrow(merge_wrappers, schema)
    return materialize(merged_df.groupBy("host").applyInArrow(merge_wrappers, schema))


def extract_main_text(
    pages_df: DataFrame,
    wrappers_df: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's article, one block per line. Wrappers are inferred unless provided.

    Pages are never truncated. Null or empty HTML, or a page with only boilerplate, yields an empty string. A page
    without a host or a wrapper is scored on its own structure. Duplicate pages never cause their text to be treated as
    template, and ties between equally weighted regions go to the first. Empty input returns no rows. Other columns
    pass through, but an existing ``text`` column is replaced.
    """

    @F.arrow_udf("string")
    def main_text_udf(wrapper_jsons: pa.Array, markups: pa.Array) -> pa.Array:
        reader_cache: dict[str | None, SlotReader] = {}

        def extract_text(wrapper: str | None, markup: str) -> str:
            if wrapper not in reader_cache:
                if len(reader_cache) == _HOSTS_PER_BATCH:
                    reader_cache.clear()
                reader_cache[wrapper] = SlotReader(
                    Term.from_json(wrapper) if wrapper else Term("page")
                )
            return reader_cache[wrapper].read(tokenize_page(markup)[0])

        pairs = zip(wrapper_jsons, markups, strict=True)
        return pa.array(
            [
                extract_text(wrapper.as_py(), markup.as_py())
                for wrapper, markup in pairs
            ],
            pa.string(),
        )

    rows_df = pages_df.select(
        F.struct("*").alias("row"), extract_host(url_col).alias("host")
    )
    joined_df = lookup_join(
        rows_df,
        (
            infer_wrappers(pages_df, url_col, html_col)
            if wrappers_df is None
            else wrappers_df
        ),
        "host",
        "left",
    )
    extracted_df = joined_df.select(
        "row",
        main_text_udf("wrapper", sanitize_text(F.col("row")[html_col])).alias("text"),
    )
    return extracted_df.select(
        *(
            F.col("row")[name].alias(name)
            for name in pages_df.columns
            if name.lower() != "text"
        ),
        "text",
    )


class SlotReader:
    """Uses a wrapper's statistics to identify the slots that hold the article, and extracts them from pages.

    A term's weight is the amount of prose it adds to an average page. Boilerplate, template text and link menus have
    zero weight.
    """

    def __init__(self, wrapper: Term) -> None:
        self.wrapper = wrapper
        _assign_weights(wrapper, wrapper, in_article=False)

    def read(self, page: Term) -> str:
        return "\n".join(
            self._blocks(self.wrapper, page, in_article=False, arrived=False)
        )

    def _blocks(
        self, term: Term, element: Term, in_article: bool, arrived: bool
    ) -> Iterator[str]:
        """Yield the article's text blocks. Once it is reached (``arrived``), lower-weight prose is not pruned."""
        in_article = in_article or term.tag == "article"
        matches = []
        for token, position in zip(
            element.children,
            _align_distinct_classes(term, element.children),
            strict=True,
        ):
            if position is None:
                _assign_weights(token, element, in_article)
            matches.append(
                (token if position is None else term.children[position], token)
            )
        candidates = _drop_trailing_sections(
            list(dict.fromkeys(match for match, _ in matches if match.weight))
        )
        parts = (
            candidates
            if in_article or arrived
            else _find_article_parts(term, candidates)
        )
        selected = set(parts or _select_article_branches(candidates))
        for match, token in matches:
            if match in selected:
                yield from (
                    [token.text]
                    if token.label == TEXT_LABEL
                    else self._blocks(match, token, in_article, bool(parts))
                )


def _align_distinct_classes(term: Term, tokens: list[Term]) -> list[int | None]:
    """Like ``align``, but unmatch different classes that share a wildcard so that each is weighted separately."""
    positions = align(term, tokens)
    for wildcard_pos in {
        pos for pos in positions if pos is not None and term.children[pos].is_wildcard
    }:
        labels = {
            token.label
            for token, pos in zip(tokens, positions, strict=True)
            if pos == wildcard_pos and token.chars
        }
        if len(labels) > 1 and term.children[wildcard_pos].weight:
            positions = [None if pos == wildcard_pos else pos for pos in positions]
    return positions


def _assign_weights(term: Term, parent: Term, in_article: bool) -> None:
    """Set ``weight`` and ``signposts`` (content hint tags) on a term and its descendants."""
    if term.label[0] == BOILERPLATE_MARKER or _is_template(term, parent):
        return
    if term.label == TEXT_LABEL:
        is_menu = 2 * term.link_chars > term.chars and (
            not in_article or parent.tag in ("li", "div")
        )
        avg_weight = 0 if is_menu and parent.tag != "h1" else term.chars / term.count
    else:
        for child in term.children:
            _assign_weights(child, term, in_article or term.tag == "article")
        avg_weight = sum(
            child.weight * min(1, child.count / term.count) for child in term.children
        )
        term.signposts = _CONTENT_HINT_TAGS.intersection([term.tag]).union(
            *(c.signposts for c in term.children if c.weight)
        )
    # Count repeated records, such as comments and teasers, only once so that they cannot outweigh the article by number.
    is_record = len(term.children) > 1
    term.weight = (
        avg_weight if is_record else avg_weight * max(1, term.count / parent.count)
    )


def _is_template(term: Term, parent: Term) -> bool:
    """Check whether a text is constant on enough pages, or on nearly all if a sibling slot has the same label."""
    if len(term.witnesses) < _MIN_TEMPLATE_PAGES or parent.digest is not None:
        return False
    has_sibling_slot = any(
        sibling.label == term.label and sibling.digest is None
        for sibling in parent.children
    )
    return term.count >= parent.count * (0.8 if has_sibling_slot else 0.2)


def _find_hinted_container(siblings: list[Term]) -> Term | None:
    """Return the highest-weight container with a content hint, if any."""
    min_weight = _HINTED_SHARE * sum(term.weight for term in siblings)
    hinted = (
        term
        for term in siblings
        if term.tag in _CONTENT_HINT_TAGS
        or term.signposts
        and term.weight >= min_weight
    )
    return max(
        (term for term in hinted if term.tag in _CONTAINER_TAGS),
        key=lambda term: term.weight,
        default=None,
    )


def _find_article_parts(parent: Term, siblings: list[Term]) -> list[Term]:
    """Return the siblings that form the article, if a headline or an enclosing ``main`` shows that it starts here."""
    container = _find_hinted_container(siblings)
    if container is None:
        return (
            siblings
            if parent.tag == "main"
            or any(term.signposts == {"h1"} for term in siblings)
            else []
        )
    if container.tag != "section" or container.signposts != {"h1"}:
        return []
    # A headline in one of several sections applies to the sibling sections too.
    parts = [
        term
        for term in siblings
        if term.tag == "section" or term.tag not in _CONTAINER_TAGS
    ]
    return parts if sum(term.tag == "section" for term in parts) > 1 else []


def _select_article_branches(siblings: list[Term]) -> list[Term]:
    """Select the siblings to descend into, preferring a hinted container and falling back to a dominant one."""
    if hinted := _find_hinted_container(siblings):
        return [hinted]
    containers = sorted(
        (term for term in siblings if term.tag in _CONTAINER_TAGS),
        key=lambda term: -term.weight,
    )
    total_weight = sum(term.weight for term in siblings)
    if not containers or containers[0].weight < _DOMINANT_SHARE * total_weight:
        return siblings
    # A container with a single plain text may just be the longest of several paragraphs.
    paragraphs = [
        term
        for term in containers
        if term.is_plain and term.label == containers[0].label
    ]
    selected = paragraphs if containers[0].is_plain else containers[:1]
    return [
        term
        for term in siblings
        if term in selected or term not in containers or term.signposts
    ]


def _drop_trailing_sections(siblings: list[Term]) -> list[Term]:
    """Drop trailing sections, such as comments, that have repeated records or start with a constant heading.

    A section that outweighs all the preceding text is kept.
    """
    while (
        len(siblings) > 1
        and (section := siblings[-1]).tag in ("div", "section")
        and not section.signposts
    ):
        has_fixed_heading = (
            section.children[0].tag in _HEADING_TAGS and not section.children[0].weight
        )
        records = [
            child
            for child in section.children
            if len(child.children) > 1 and child.children[0].tag not in _HEADING_TAGS
        ]
        has_records = any(
            record.count > section.count and record.tag in _CONTAINER_TAGS
            for record in records
        )
        if not (has_fixed_heading or has_records) or section.weight > sum(
            term.weight for term in siblings[:-1]
        ):
            break
        siblings = siblings[:-1]
    return siblings


def _to_record_batch(wrappers: dict[str, Term]) -> pa.RecordBatch:
    return pa.record_batch(
        [list(wrappers), [wrapper.to_json() for wrapper in wrappers.values()]],
        _WRAPPER_SCHEMA,
    )
