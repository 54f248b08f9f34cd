"""Extract the main text of web pages using wrapper induction per host and layout.

Each page's DOM tree is aligned with that of another page with the same layout. Constant text is treated as template,
and slots with varying text as content. Alignment covers the full tree. Rotating menus and ads are detected by their
links or markup, but the wrapper overrides that classification when nothing else varies as much.
Induction shuffles only page outlines, and large layouts are split into tiles whose partial counts are summed.

Counts from all layouts are also aggregated into a host-level wrapper. This is the fallback for layouts that are new or
have too few pages to identify a template reliably; such pages are pooled and aligned with the most similar in the pool.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoledger.llm.batches import as_list, chunks
from genoledger.llm.corpus import bound_text_batches
from genoledger.llm.dom import PageParser, child_key, flatten_tree, unflatten_tree
from genoledger.llm.skew import join_skewed_groups
from genoledger.llm.wrappers import (
    TEMPLATE_FRACTION,
    MIN_PAGES_TO_DROP_PROSE,
    ROOT_SLOT,
    extract_anchors,
    compute_layout_signature,
    main_text,
    count_pair_differences,
    unmark_page_containers,
)
from genoledger.operators.spreading import BROADCAST_ROWS, repartition_for_fanout
from genoledger.storage.workspace import write_scratch_table

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_TALLY_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        **dict.fromkeys(("layout", "anchor", "key", "pages", "chars"), pa.int64()),
    }
)
_OUTLINE_SCHEMA = "layout long, shape long, anchors array<long>, outline string"
_TILE_PAGES = 64


def induce_wrappers(pages: DataFrame, pages_per_tile: int = _TILE_PAGES) -> DataFrame:
    """Learn wrappers from all pages and return a materialized table with a ``wrapper`` per ``host``, ``layout`` and ``anchor``.

    An anchor is a path or a slot. Each page is joined only to the rows for its own anchors, so wrappers can be any size.
    """
    return _induce_from_outlines(_build_outlines(pages), pages_per_tile)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for each row. By default, wrappers are induced from ``pages``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines;
    ``br`` ends a block. Null or empty HTML yields empty text. Pages without a wrapper (null URL, only page on the
    host, or all pages on the host are duplicates) fall back to markup and text-length heuristics. Slots tied on weight
    are all kept. Duplicate rows are preserved, and empty input yields no rows. Pages are parsed in full regardless of
    length or depth; alignment time is quadratic in the length of the page's longest sibling list.
    """
    outlines = _build_outlines(pages)
    shape_wrappers = _get_wrappers_by_shape(
        outlines,
        _induce_from_outlines(outlines, _TILE_PAGES) if wrappers is None else wrappers,
    )
    parse_batches = partial(_outline_batches, with_texts=True)
    parsed_pages = _with_host(pages).mapInArrow(
        parse_batches, f"page_id long, url string, host string, {_OUTLINE_SCHEMA}"
    )
    json_wrappers = shape_wrappers.withColumn("wrapper", F.to_json("wrapper"))
    if (
        shape_wrappers.agg(F.sum(F.size("wrapper") + 1)).first()[0] or 0
    ) <= BROADCAST_ROWS:
        joined = parsed_pages.join(F.broadcast(json_wrappers), "shape", "left")
    else:
        # Pages without a host are not counted and could skew one task, so salt their join key with values that match no wrapper.
        salted_shape = F.when(
            F.col("host") == "",
            -1 - F.shiftrightunsigned(F.xxhash64("page_id", "outline"), 1),
        )
        salted_pages = parsed_pages.withColumn(
            "shape", F.coalesce(salted_shape, "shape")
        )
        joined = join_skewed_groups(
            salted_pages, json_wrappers, "shape", F.struct("page_id", "url"), "left"
        )
    extraction_input = joined.select("page_id", "url", "outline", "wrapper")
    texts = extraction_input.mapInArrow(
        _extract_batches, "page_id long, url string, text string"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _with_host(pages: DataFrame) -> DataFrame:
    bound_text_batches(pages.sparkSession)
    normalized = pages.selectExpr(
        "CAST(page_id AS long)",
        "string(url) AS url",
        "coalesce(string(html), '') AS html",
    )
    return normalized.withColumn(
        "host", F.coalesce(F.lower(F.regexp_extract("url", _HOST, 1)), F.lit(""))
    )


def _build_outlines(pages: DataFrame) -> DataFrame:
    pages_with_host = (
        _with_host(pages)
        .filter("host != ''")
        .selectExpr("host", "xxhash64(page_id, html) AS page", "html")
    )
    return write_scratch_table(
        pages_with_host.mapInArrow(
            _outline_batches, f"host string, page long, {_OUTLINE_SCHEMA}"
        )
    )


def _induce_from_outlines(outlines: DataFrame, pages_per_tile: int) -> DataFrame:
    host_layout = F.xxhash64("host")
    layout_sizes = write_scratch_table(
        outlines.groupBy("host", "layout").agg(F.count("*").alias("n_rows"))
    )
    group_key = F.when(
        F.col("n_rows") >= MIN_PAGES_TO_DROP_PROSE, F.col("layout")
    ).otherwise(host_layout)
    group_sizes = write_scratch_table(
        layout_sizes.groupBy(group_key.alias("layout")).agg(
            F.sum("n_rows").alias("n_rows")
        )
    )
    group_pages = (
        join_skewed_groups(outlines, layout_sizes.drop("host"), "layout", "page")
        .withColumn("layout", group_key)
        .drop("n_rows")
    )
    tile_id = F.pmod("page", F.ceil(F.col("n_rows") / pages_per_tile))
    tiled_pages = join_skewed_groups(
        group_pages, group_sizes.filter("n_rows > 1"), "layout", "page"
    ).withColumn("tile", tile_id)
    key_counts = write_scratch_table(
        repartition_for_fanout(tiled_pages, "layout", "tile")
        .sortWithinPartitions(
            "layout",
            "tile",
            F.when(F.col("layout") == host_layout, F.col("anchors")),
            "page",
        )
        .select("host", "layout", "tile", "outline")
        .mapInArrow(
            _tally_batches,
            "host string, layout long, anchor long, key long, pages long, chars long",
        )
        .withColumn(
            "layout", F.explode(F.array_distinct(F.array("layout", host_layout)))
        )
        .groupBy("host", "layout", "anchor", "key")
        .agg(F.sum("pages").alias("pages"), F.sum("chars").alias("chars"))
        .filter("pages > 1")
    ).withColumn("place", F.xxhash64("layout", "anchor"))
    aligned_count = F.max(
        F.when(F.col("key") == F.col("anchor"), F.col("pages"))
    ).alias("aligned")
    anchor_totals = write_scratch_table(
        key_counts.groupBy("place").agg(F.count("*").alias("n_rows"), aligned_count)
    )
    # Non-constant text blocks are treated the same as unknown ones, so filtering them out does not affect the result.
    frequent_keys = join_skewed_groups(
        key_counts, anchor_totals, "place", "key"
    ).filter(F.col("pages") >= TEMPLATE_FRACTION * F.col("aligned"))
    wrapper = F.sort_array(F.collect_list(F.array("key", "pages", "chars"))).alias(
        "wrapper"
    )
    return write_scratch_table(
        frequent_keys.groupBy("host", "layout", "anchor").agg(wrapper)
    )


def _get_wrappers_by_shape(outlines: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return a materialized table of each ``shape``, its page count (``n_rows``) and the ``wrapper`` entries for its anchors."""
    shape_columns = (
        F.first(name).alias(name) for name in ("host", "layout", "anchors")
    )
    shapes = write_scratch_table(
        outlines.groupBy("shape").agg(F.count("*").alias("pages"), *shape_columns)
    )
    supported_layouts = wrappers.filter(
        (F.col("anchor") == ROOT_SLOT)
        & (F.col("wrapper")[0][1] >= MIN_PAGES_TO_DROP_PROSE)
    )
    shape_layouts = _skewed_left_join(
        shapes, supported_layouts.selectExpr("layout", "layout AS own"), "layout"
    )
    lookup_keys = shape_layouts.withColumn("anchor", F.explode("anchors")).select(
        "shape",
        "pages",
        F.xxhash64(F.coalesce("own", F.xxhash64("host")), "anchor").alias("place"),
    )
    wrapper_lookup = wrappers.select(
        F.xxhash64("layout", "anchor").alias("place"), "wrapper"
    )
    wrapper = F.sort_array(F.flatten(F.collect_list("wrapper"))).alias("wrapper")
    joined = _skewed_left_join(
        write_scratch_table(lookup_keys), wrapper_lookup, "place"
    )
    return write_scratch_table(
        joined.groupBy("shape").agg(F.max("pages").alias("n_rows"), wrapper)
    )


def _skewed_left_join(shapes: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join ``shapes`` to ``lookup`` on a ``key`` that may be heavily skewed."""
    groups = write_scratch_table(
        shapes.groupBy(key).agg(F.count("*").alias("n_rows")).join(lookup, key, "left")
    )
    return join_skewed_groups(shapes, groups, key, "shape").drop("n_rows")


def _outline_batches(
    batches: Iterator[pa.RecordBatch], with_texts: bool = False
) -> Iterator[pa.RecordBatch]:
    """Parse each page into its layout, anchors, shape (a hash of the layout and anchors) and JSON-serialized tree."""

    def parse_page(host: str, html: str) -> tuple[int, int, list[int], str]:
        tree = unmark_page_containers(parser.parse(html))
        layout = child_key(compute_layout_signature(tree), host)
        anchors = extract_anchors(tree)
        outline = json.dumps(
            flatten_tree(tree, with_texts), ensure_ascii=False, separators=(",", ":")
        )
        return layout, child_key(layout, str(sorted(anchors))), anchors, outline

    parser = PageParser()
    for chunk in chunks(batches, "html"):
        parsed_pages = map(parse_page, as_list(chunk["host"]), as_list(chunk["html"]))
        output_batch = chunk.drop_columns("html")
        for name, values in zip(
            ("layout", "shape", "anchors", "outline"), zip(*parsed_pages)
        ):
            output_batch = output_batch.append_column(name, pa.array(values))
        yield output_batch


def _tally_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align each page with the next in its tile, wrapping around so that every page is counted once."""
    rows = (
        row
        for chunk in chunks(batches, "outline")
        for row in zip(
            *(as_list(chunk[name]) for name in ("host", "layout", "tile", "outline"))
        )
    )
    for (host, layout, _), tile_rows in groupby(rows, itemgetter(0, 1, 2)):
        trees = (unflatten_tree(json.loads(outline)) for *_, outline in tile_rows)
        first_tree, page_counts, char_counts = next(trees), Counter(), Counter()
        for tree, next_tree in pairwise(chain([first_tree], trees, [first_tree])):
            for anchor, key, varying_chars in count_pair_differences(tree, next_tree):
                page_counts[anchor, key] += 1
                char_counts[anchor, key] += varying_chars
        if count_rows := [
            (host, layout, *entry, page_counts[entry], char_counts[entry])
            for entry in page_counts
        ]:
            yield pa.record_batch(list(map(list, zip(*count_rows))), _TALLY_SCHEMA)


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    @lru_cache(256)
    def parse_wrapper(wrapper_json: str | None) -> dict[int, tuple[int, int]]:
        return {
            key: (n_pages, n_chars)
            for key, n_pages, n_chars in json.loads(wrapper_json or "[]")
        }

    for chunk in chunks(batches, "outline"):
        texts = [
            main_text(unflatten_tree(json.loads(outline)), parse_wrapper(wrapper_json))
            for outline, wrapper_json in zip(
                as_list(chunk["outline"]), as_list(chunk["wrapper"])
            )
        ]
        yield pa.record_batch(
            {"page_id": chunk["page_id"], "url": chunk["url"], "text": texts}
        )
