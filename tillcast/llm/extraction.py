"""Main text extraction from web pages, using wrappers (page templates) inferred from all pages of each host.

Tasks aggregate pages with the same shape (tag structure), so wrapper inference shuffles no text. A host's distinct
shapes are aligned in up to 64 tasks and merged in a final one, in a deterministic order. A wrapper retains every slot.
If it is too large to join to each page, a page receives only the terms that its own shape uses.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.articles import compute_dedup_keys, deduplicate_pages
from tillcast.llm.frames import pack_row, hash_partition_id, unpack_row
from tillcast.llm.html_tokens import read_page
from tillcast.llm.texts import slice_batches, text_or_empty
from tillcast.llm.wrappers import (
    SlotStats,
    WrapperNode,
    find_article_slots,
    as_duplicate_stats,
    extract_draft,
    compute_slot_stats,
    fitted,
    wrapper_from_json,
    wrapper_from_shape,
    generalise,
)
from tillcast.operators.lookup import Lookup
from tillcast.session import checkpoint, checkpoint_as_table

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_PARTITIONS_PER_HOST = 64
_MAX_BUFFERED_SLOTS = 100_000
_ROWS_PER_BATCH = 256
_LARGE_WRAPPER_BYTES = 32 << 10
_PAGE_SUMMARY_SCHEMA = (
    "host string, page long, shape string, fillings string, keys array<array<long>>"
)
_PARTIAL_WRAPPER_SCHEMA = "host string, part int, wrapper string"


def infer_wrappers(
    pages: DataFrame, *, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return one row per ``host`` with its ``wrapper`` as JSON. Pages whose URL is null or has no host are skipped.

    Pages with identical markup count once. Near-duplicates all contribute to the wrapper, but count as one article.
    """
    with_host = pages.select(
        _extract_host(url).alias("host"), text_or_empty(html).alias("text")
    ).dropna()
    with_host = with_host.withColumn("page", F.xxhash64("host", "text"))
    summaries = checkpoint_as_table(
        with_host.mapInArrow(_summarise_pages, _PAGE_SUMMARY_SCHEMA)
    )
    canonical_pages = deduplicate_pages(summaries).withColumn("is_first", F.lit(True))
    page_stats = summaries.drop("keys").distinct().join(canonical_pages, "page", "left")
    page_stats = page_stats.select("host", "shape", "fillings", "is_first")
    shapes = page_stats.mapInArrow(
        _aggregate_shapes, "host string, shape string, fillings string"
    )
    shapes = shapes.withColumn("part", hash_partition_id(_PARTITIONS_PER_HOST, "shape"))
    ordered = shapes.repartition("host", "part").sortWithinPartitions(
        "host", "part", "shape"
    )
    partials = (
        ordered.mapInArrow(_align_shapes, _PARTIAL_WRAPPER_SCHEMA)
        .repartition("host")
        .sortWithinPartitions("host", "part")
    )
    return partials.mapInArrow(_align_partial_wrappers, "host string, wrapper string")


def with_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    *,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's article, one line per block, without boilerplate (menus, ads, comments).

    ``wrappers`` are inferred from ``pages`` by default. A page with no wrapper or no host falls back to its own
    structure. Null or empty pages, and pages with no article, give an empty string. All rows are preserved, including
    duplicates, as are all columns except an existing ``text``, which is replaced. Pages are never truncated, and empty
    input gives an empty result. If candidate article containers tie, the first is used.
    """
    wrappers = checkpoint(
        infer_wrappers(pages, url=url, html=html) if wrappers is None else wrappers
    )
    with_host = pages.select(
        pack_row(pages), _extract_host(url).alias("host"), F.col(url).alias("url")
    )
    markup = text_or_empty(f"row.`{html}`")
    joined = _with_wrapper(with_host, markup, wrappers)
    extract_udf = F.arrow_udf(_extract_texts, "string").asNondeterministic()
    return unpack_row(joined.withColumn("text", extract_udf(markup, "wrapper")), "text")


def extract_main_text(markup: str, wrapper: WrapperNode | None) -> str:
    """Extract the article text from a single page."""
    page = read_page(markup)
    block_indices = sorted(
        index
        for slot in find_article_slots(wrapper, page)
        for index in page.slots[slot]
    )
    return "\n".join([page.blocks[index] for index in block_indices])


def _extract_host(url: str) -> Column:
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def _with_wrapper(pages: DataFrame, markup: Column, wrappers: DataFrame) -> DataFrame:
    """Join each page to its ``wrapper``. Large wrappers are first pruned per shape, which does not affect results."""
    is_large = F.octet_length("wrapper") > _LARGE_WRAPPER_BYTES
    by_host = wrappers.select(
        "host",
        is_large.alias("is_large"),
        F.when(~is_large, F.col("wrapper")).alias("wrapper"),
    )
    joined = Lookup(by_host, ["host"]).attach(pages, spread_by=["url"])
    large_wrappers = wrappers.filter(is_large)
    if large_wrappers.isEmpty():
        return joined
    shape_udf = F.arrow_udf(_parse_shapes, "string").asNondeterministic()
    with_shape = joined.withColumn(
        "shape", shape_udf(F.when(F.col("is_large"), markup))
    )
    shapes = with_shape.select(
        "host", hash_partition_id(_PARTITIONS_PER_HOST, "shape").alias("part"), "shape"
    ).dropna()
    shapes = checkpoint(shapes.distinct())
    combined = shapes.unionByName(
        shapes.select("host", "part").distinct().join(large_wrappers, "host"),
        allowMissingColumns=True,
    )
    ordered = combined.repartition("host", "part").sortWithinPartitions(
        "host", "part", F.asc_nulls_first("shape")
    )
    ordered = ordered.select("host", "part", "shape", "wrapper")
    by_shape = Lookup(
        ordered.mapInArrow(
            _fit_wrappers_to_shapes, "host string, shape string, fitted string"
        ),
        ["host", "shape"],
    )
    return by_shape.attach(with_shape, spread_by=["url"]).withColumn(
        "wrapper", F.coalesce("wrapper", "fitted")
    )


def _parse_shapes(markups: pa.Array) -> pa.Array:
    return pa.array(
        [
            read_page(markup.as_py()).shape if markup.is_valid else None
            for markup in markups
        ],
        pa.string(),
    )


def _fit_wrappers_to_shapes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Prune each host's wrapper to each of its shapes. The wrapper row must come first in each (host, part) group."""

    def iter_fitted_wrappers() -> Iterator[tuple]:
        for (host, _), rows in groupby(_iter_rows(batches), itemgetter(0, 1)):
            wrapper = wrapper_from_json(next(rows)[3])
            yield from (
                (host, row[2], json.dumps(fitted(wrapper, row[2]))) for row in rows
            )

    return _rows_to_batches(
        iter_fitted_wrappers(), host=pa.string(), shape=pa.string(), fitted=pa.string()
    )


def _extract_texts(markups: pa.Array, wrappers: pa.Array) -> pa.Array:
    """Extract each page's main text, grouping pages by wrapper so that each wrapper is parsed once per batch."""
    encoded = wrappers.fill_null("").dictionary_encode()
    codes = encoded.indices.to_pylist()
    texts = [""] * len(markups)
    for code, rows in groupby(
        sorted(range(len(codes)), key=codes.__getitem__), codes.__getitem__
    ):
        wrapper = (
            wrapper_from_json(wrapper_json)
            if (wrapper_json := encoded.dictionary[code].as_py())
            else None
        )
        for row in rows:
            texts[row] = extract_main_text(markups[row].as_py(), wrapper)
    return pa.array(texts, pa.string())


def _summarise_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        pages = [read_page(markup.as_py()) for markup in batch["text"]]
        yield pa.record_batch(
            {
                "host": batch["host"],
                "page": batch["page"],
                "shape": [page.shape for page in pages],
                "fillings": [json.dumps(compute_slot_stats(page)) for page in pages],
                "keys": compute_dedup_keys([extract_draft(page) for page in pages]),
            }
        )


def _aggregate_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_partial_aggregates() -> Iterator[tuple]:
        buffer, buffered_slots = {}, 0
        for host, shape, stats_json, is_first in _iter_rows(batches):
            stats = [SlotStats(*fields) for fields in json.loads(stats_json)]
            stats = stats if is_first else as_duplicate_stats(stats)
            existing = buffer.get((host, shape))
            buffer[host, shape] = (
                _merge_fillings(existing, stats) if existing else stats
            )
            buffered_slots += 0 if existing else len(stats) + 1
            if buffered_slots > _MAX_BUFFERED_SLOTS:
                yield from buffer.items()
                buffer, buffered_slots = {}, 0
        yield from buffer.items()

    rows = ((*key, json.dumps(stats)) for key, stats in iter_partial_aggregates())
    return _rows_to_batches(
        rows, host=pa.string(), shape=pa.string(), fillings=pa.string()
    )


def _align_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_shape_wrappers(rows: Iterable[tuple]) -> Iterator[WrapperNode]:
        for shape, group in groupby(rows, itemgetter(1)):
            yield wrapper_from_shape(
                shape,
                reduce(
                    _merge_fillings,
                    (
                        [SlotStats(*fields) for fields in json.loads(row[2])]
                        for row in group
                    ),
                ),
            )

    aligned = (
        (*key, _merge_wrappers(iter_shape_wrappers(rows)))
        for key, rows in groupby(_iter_rows(batches), itemgetter(0, 3))
    )
    return _rows_to_batches(
        aligned, host=pa.string(), part=pa.int32(), wrapper=pa.string()
    )


def _align_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    hosts = groupby(_iter_rows(batches), itemgetter(0))
    aligned = (
        (host, _merge_wrappers(wrapper_from_json(row[2]) for row in rows))
        for host, rows in hosts
    )
    return _rows_to_batches(aligned, host=pa.string(), wrapper=pa.string())


def _merge_wrappers(wrappers: Iterable[WrapperNode]) -> str:
    return json.dumps(reduce(generalise, wrappers))


def _merge_fillings(ours: list[SlotStats], theirs: list[SlotStats]) -> list[SlotStats]:
    return list(map(SlotStats.plus, ours, theirs))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _rows_to_batches(
    rows: Iterable[tuple], **columns: pa.DataType
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(zip(*batch)), schema=pa.schema(columns))
        for batch in batched(rows, _ROWS_PER_BATCH)
    )
