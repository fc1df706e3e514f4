"""Extract the main text of web pages using wrappers (page templates) inferred per host.

A host's wrapper (see `wrappers`) is inferred from all of its pages. Each slot records its text
length, its link text length, and whether the text varies across pages. Each page is then matched
against the wrapper, and `main_content` selects the slots that contain the article.

Wrapper size is unbounded. A large wrapper is stored as a trunk of its most common terms plus one
branch per remaining label path. Each page is joined to the trunk and the branches for its own paths.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce
from itertools import batched, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode_outer,
    length,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    sha2,
    sort_array,
    unhex,
    when,
    xxhash64,
)

from tillwise.llm import wrappers
from tillwise.llm.frames import pack, batched_text_udf, unpack
from tillwise.llm.html_tokens import TokenizedPage, tokenize
from tillwise.llm.main_content import select_content_indices
from tillwise.llm.wrappers import Slot, Term
from tillwise.operators.skew import join_lookup
from tillwise.sources.scratch import materialize, release_materialized

# Pre-aggregate each host's layouts in this many partitions, so no task gets all of a large host.
PARTITIONS_PER_HOST = 256
# Maximum number of wrapper terms joined to every page of a host. The rest are joined as needed.
MAX_TERMS = 2_000

_BATCH_SIZE = 1_000
_LAYOUT_CACHE_SIZE = 2_048
_LAYOUT_SCHEMA = "host string, tokens string, slots array<bigint>"
_PARTIAL_WRAPPER_SCHEMA = "host string, part bigint, wrapper binary"
_WRAPPER_TABLE_SCHEMA = (
    "host string, wrapper binary, expression string, is_trunk boolean, path binary"
)


def infer_wrappers(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Infer and materialize a ``wrapper`` and its human-readable ``expression`` for each ``host``.

    Each host's main row has an empty ``path``. If ``is_trunk`` is true, the wrapper exceeds
    `MAX_TERMS` terms and the host has an additional row for each ``path`` missing from the trunk.

    Pages with the same host, layout and texts are deduplicated. Only token streams and statistics
    are shuffled. The result does not depend on the order or partitioning of ``pages``.
    """
    html_df = pages.select(
        _extract_host(url_col).alias("host"), _sanitize_html(html_col).alias("html")
    )
    layouts_df = (
        html_df.mapInArrow(_compute_page_stats, _LAYOUT_SCHEMA)
        .distinct()
        .mapInArrow(_aggregate_layouts, _LAYOUT_SCHEMA)
    )
    salted_df = layouts_df.withColumn(
        "part", pmod(xxhash64("tokens"), lit(PARTITIONS_PER_HOST))
    )
    wrappers_df = (
        salted_df.repartition("host", "part")
        .sortWithinPartitions("host", "part", "tokens")
        .mapInArrow(_build_partial_wrappers, _PARTIAL_WRAPPER_SCHEMA)
        .repartition("host")
        .sortWithinPartitions("host", "part")
        .mapInArrow(_merge_partial_wrappers, _WRAPPER_TABLE_SCHEMA)
    )
    return materialize(wrappers_df)


def extract_main_text(
    pages: DataFrame,
    wrappers_df: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's article, minus menus, notices, ads, comments and markup.

    Character references are decoded, whitespace is collapsed, and blocks are joined with newlines
    in document order. ``wrappers_df`` is the output of `infer_wrappers`; by default it is inferred
    from ``pages``.

    Null or empty HTML yields an empty string, and long or malformed pages are parsed in full. Pages
    whose URL is null or has no host share one wrapper. Duplicate pages each get their text, even if
    the host has no other pages, and sections that tie in size are all kept. Empty input returns an
    empty result.
    """
    wrappers_df = (
        infer_wrappers(pages, url_col, html_col) if wrappers_df is None else wrappers_df
    )
    packed_df = pack(
        pages,
        host=_extract_host(url_col),
        html=_sanitize_html(html_col),
        key=F.hash(url_col, html_col),
    )
    joined_df = _join_wrappers(packed_df, wrappers_df)

    @arrow_udf("string")
    def extract_text_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        find_indices_cached = lru_cache(_LAYOUT_CACHE_SIZE)(_find_content_indices)
        attach_branches_cached = lru_cache(_LAYOUT_CACHE_SIZE)(_attach_branches)

        def extract_text(
            source: str | None, wrapper: bytes | None, branches: list | None
        ) -> str:
            wrapper = (
                wrapper
                if branches is None
                else attach_branches_cached(wrapper, *branches)
            )
            return extract_page_text(tokenize(source), wrapper, find_indices_cached)

        for columns in batches:
            texts = [
                extract_text(*(value.as_py() for value in row)) for row in zip(*columns)
            ]
            yield pa.array(texts, pa.string())

    return unpack(
        joined_df.withColumn("text", extract_text_udf("html", "wrapper", "branches")),
        "text",
    )


def _join_wrappers(pages_df: DataFrame, wrappers_df: DataFrame) -> DataFrame:
    """Join each page to its host's ``wrapper`` and, if that is a trunk, the ``branches`` it needs."""
    is_branch = length("path") > 0
    hosts_df = wrappers_df.filter(~is_branch).select("host", "wrapper", "is_trunk")
    if hosts_df.filter("is_trunk").isEmpty():
        joined_df = join_lookup(pages_df, hosts_df, ["host"], row_key="key")
        return joined_df.withColumn("branches", lit(None).cast("array<binary>"))

    joined_df = join_lookup(pages_df, materialize(hosts_df), ["host"], row_key="key")
    joined_df = joined_df.withColumn("digest", unhex(sha2("html", 256)))
    paths = explode_outer(
        batched_text_udf(_extract_paths, "array<binary>")("html")
    ).alias("path")
    page_paths_df = materialize(
        joined_df.filter("is_trunk").select("host", "digest", paths, "key")
    )
    branches_df = wrappers_df.filter(is_branch).select("host", "path", "wrapper")
    matched_branches_df = join_lookup(
        page_paths_df, branches_df, ["host", "path"], row_key="key", how="inner"
    )
    sorted_branches = sort_array(collect_set("wrapper")).alias("branches")
    page_branches_df = materialize(
        matched_branches_df.groupBy("host", "digest").agg(sorted_branches)
    )
    release_materialized(page_paths_df)
    return join_lookup(
        joined_df, page_branches_df, ["host", "digest"], row_key="key"
    ).withColumn("branches", when(col("is_trunk"), coalesce("branches", array())))


def _extract_paths(sources: pa.Array) -> pa.ListArray:
    paths = [
        wrappers.hash_label_paths(tokenize(source).tokens)
        for source in sources.to_pylist()
    ]
    return pa.array(paths, pa.list_(pa.binary()))


def _attach_branches(trunk: bytes, *branches: bytes) -> bytes:
    return wrappers.encode(wrappers.attach_branches(trunk, *branches))


def _find_content_indices(encoded: bytes | None, tokens: str) -> list[int] | None:
    """Return the indices of the content texts, or None if any text has no slot in the wrapper."""
    if encoded is None:
        return None
    page_wrapper = wrappers.build_literal_wrapper(
        tokens.split(), (Slot(places=(index,)) for index in count())
    )
    merged_wrapper = wrappers.generalize(wrappers.decode(encoded), page_wrapper)
    is_covered = all(term.slot.pages for term in merged_wrapper.walk() if term.slot)
    return select_content_indices(merged_wrapper) if is_covered else None


def extract_page_text(
    page: TokenizedPage,
    wrapper: bytes | None,
    find_indices: Callable = _find_content_indices,
) -> str:
    """Extract a page's article with an encoded wrapper, or from the page alone if not covered."""
    indices = find_indices(wrapper, " ".join(page.tokens))
    if indices is None:
        indices = select_content_indices(
            wrappers.build_literal_wrapper(page.tokens, _build_page_slots(page))
        )
    return "\n".join(page.texts[index] for index in indices)


def _extract_host(url_col: str) -> Column:
    authority_pattern = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)"
    return lower(regexp_extract(coalesce(url_col, lit("")), authority_pattern, 1))


def _sanitize_html(html_col: str) -> Column:
    return make_valid_utf8(col(html_col).cast("string"))


def _build_page_slots(page: TokenizedPage) -> list[Slot]:
    return [
        Slot(1, len(text), link_chars, 1 + zlib.crc32(text.encode()), (index,))
        for index, (text, link_chars) in enumerate(zip(page.texts, page.link_chars))
    ]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_SIZE):
            yield from batch.slice(start, _BATCH_SIZE).to_pylist()


def _compute_page_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's token stream and per-text size and hash. Duplicates give identical rows."""
    for rows in batched(_rows(batches), _BATCH_SIZE):
        pages = ((row["host"], tokenize(row["html"])) for row in rows)
        yield _build_layout_batch(
            (host, " ".join(page.tokens), _build_page_slots(page))
            for host, page in pages
        )


def _aggregate_layouts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate slot statistics by host and token stream within each batch."""
    for batch in filter(len, batches):
        slots_by_layout: dict[tuple[str, str], list[Slot]] = {}
        for row in _rows([batch]):
            key, slots = (row["host"], row["tokens"]), _slots(row)
            slots_by_layout[key] = (
                list(map(Slot.merged, slots_by_layout[key], slots))
                if key in slots_by_layout
                else slots
            )
        yield _build_layout_batch(
            (*key, slots) for key, slots in slots_by_layout.items()
        )


def _build_layout_batch(
    layouts: Iterable[tuple[str, str, list[Slot]]],
) -> pa.RecordBatch:
    """Build a record batch of hosts, token streams and slots, flattened to four integers per slot."""
    hosts, tokens, slot_lists = zip(*layouts)
    flattened_slots = [
        [value for slot in slots for value in slot[:4]] for slots in slot_lists
    ]
    slots = pa.array(flattened_slots, pa.list_(pa.int64()))
    return pa.record_batch({"host": hosts, "tokens": tokens, "slots": slots})


def _slots(row: dict) -> list[Slot]:
    return [Slot(*fields) for fields in batched(row["slots"], 4)]


def _merge_terms(terms: Iterable[Term]) -> Term:
    """Merge all terms into one wrapper. Short runs are merged first to avoid quadratic time."""
    runs, has_capacity = [], False
    for term in terms:
        runs.append(
            wrappers.generalize(runs.pop(), term)
            if has_capacity and runs[-1].parts
            else term
        )
        has_capacity = _is_within_term_limit(runs[-1])
    return wrappers.generalize_all([run for run in runs if run.parts] or runs)


def _is_within_term_limit(wrapper: Term) -> bool:
    return sum(1 for _ in wrapper.walk()) <= MAX_TERMS


def _to_record_batches(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    column_names = [field.split()[0] for field in schema.split(",")]
    for batch in batched(rows, _BATCH_SIZE):
        yield pa.record_batch(list(zip(*batch)), column_names)


def _build_partial_wrappers(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_literal_wrappers(rows: Iterable[dict]) -> Iterator[Term]:
        for tokens, layout_rows in groupby(rows, itemgetter("tokens")):
            slot_lists = map(_slots, layout_rows)
            slots = reduce(
                lambda acc, row_slots: list(map(Slot.merged, acc, row_slots)),
                slot_lists,
            )
            yield wrappers.build_literal_wrapper(tokens.split(), slots)

    groups = groupby(_rows(batches), itemgetter("host", "part"))
    return _to_record_batches(
        (
            (*key, wrappers.encode(_merge_terms(iter_literal_wrappers(rows))))
            for key, rows in groups
        ),
        _PARTIAL_WRAPPER_SCHEMA,
    )


def _merge_partial_wrappers(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_wrapper_rows() -> Iterator[tuple]:
        for host, rows in groupby(_rows(batches), itemgetter("host")):
            wrapper = _merge_terms(wrappers.decode(row["wrapper"]) for row in rows)
            if _is_within_term_limit(wrapper):
                yield host, wrappers.encode(wrapper), wrapper.expression(), False, b""
            else:
                trunk, branches = wrappers.split(wrapper, MAX_TERMS)
                yield host, trunk, wrappers.attach_branches(
                    trunk
                ).expression(), True, b""
                yield from (
                    (host, branch, "", False, path) for path, branch in branches.items()
                )

    return _to_record_batches(iter_wrapper_rows(), _WRAPPER_TABLE_SCHEMA)
