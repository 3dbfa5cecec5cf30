"""Extract the main text of web pages by removing boilerplate shared with neighbouring pages.

Pages with adjacent paths on the same host usually share a template. Each page is aligned with its
neighbours by longest common subsequence (LCS), and the shared lines are removed. The comparison
shuffles only line hashes, and hosts of any size are distributed across all tasks.
"""

from collections import Counter, deque
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    pack_row_struct,
    map_text_batches,
    unpack_row_struct,
    sanitize_text,
)
from tillhouse.llm.html_lines import Line, extract_text_lines
from tillhouse.operators.first_row import first_row_per_key
from tillhouse.operators.lookup import Dimension
from tillhouse.operators.ordering import with_row_number
from tillhouse.storage.scratch import scratch_table

# Group 1 captures the host; group 2 captures the path and query string.
_URL_PATTERN = r"(?s)^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
# Maximum number of cells in the LCS table. Larger alignments are split recursively.
_TABLE_CELLS = 2**24
# Minimum text overlap for a page with the same path to be a near-duplicate. The first applies to
# non-template text; the second applies to all text when no other path identifies the template.
_ARTICLE_DUPLICATE_THRESHOLD = 0.5
_PAGE_DUPLICATE_THRESHOLD = 0.8

# For each neighbour, the indices of the lines that the page shares with it.
SharedLineIndices = Sequence[Sequence[int]]


def extract_main_text(pages: DataFrame, neighbours_per_side: int = 2) -> DataFrame:
    """Add a ``text`` column with each page's article, extracted using its ``url`` and ``html``.

    Also adds ``template_lines``, the number of lines removed because neighbouring pages share them.
    See ``extract_article_lines`` for the full filtering rules.

    Neighbours are the nearest distinct pages: any number of duplicates, or of query string variants
    of one path, count as one. See ``exclude_duplicate_pages`` for variants that are not duplicates.

    Null HTML produces empty text. A page with no host, or the only page on its host, is extracted
    from markup alone. Rows with the same URL and HTML count as one page and get the same text.
    """
    rows = pack_row_struct(
        pages,
        page=F.struct(*(F.xxhash64(name).alias(name) for name in ("url", "html"))),
    )
    outlines = rows.select(
        "page",
        F.lower(F.regexp_extract("row.url", _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract("row.url", _URL_PATTERN, 2).alias("path"),
        map_text_batches(
            _build_outlines, "lines array<long>, content long", "row.html"
        ).alias("outline"),
    ).select("page", "host", "path", "outline.*")
    outlines = scratch_table(outlines.where("host <> ''").distinct()).where(
        "size(lines) > 0"
    )
    shared_lines = Dimension.stored(
        scratch_table(_compare_with_neighbours(outlines, neighbours_per_side))
    )

    @F.arrow_udf("text string, template_lines long")
    def extract(html: pa.Array, variants: pa.Array, others: pa.Array) -> pa.Array:
        return _extract_articles(html, variants, others, 2 * neighbours_per_side)

    article = extract(sanitize_text("row.html"), "variants", "others")
    rows = shared_lines.attach_to(rows, ["page"]).select(
        "row", article.alias("article")
    )
    return unpack_row_struct(
        rows, text=F.col("article.text"), template_lines=F.col("article.template_lines")
    )


def exclude_duplicate_pages(
    lines: Sequence[Line], variants: SharedLineIndices, others: SharedLineIndices
) -> SharedLineIndices:
    """Return the non-duplicate neighbours: same-path ``variants`` first, then ``others``.

    A query string may identify a different page (``?id=7``) or the same one (``?ref=mail``), so
    variants are compared by text. Lines shared with other paths are treated as template and ignored.
    Without such lines a large template could dominate the comparison, so a duplicate must also
    overlap every region that has multiple lines of prose.
    """

    def count_chars(indices: set[int]) -> int:
        return sum(len(lines[idx].text) for idx in indices)

    content_indices = _get_content_line_indices(lines)
    others = [common for common in others if not content_indices.issubset(common)]
    unique_indices = content_indices.difference(*others)

    def is_duplicate(common: set[int]) -> bool:
        if any(others):
            return count_chars(common) >= _ARTICLE_DUPLICATE_THRESHOLD * count_chars(
                unique_indices
            )
        matched_regions = {lines[idx].region for idx in common}
        prose_counts = Counter(
            lines[idx].region for idx in unique_indices if not lines[idx].is_link
        )
        lacks_region = any(
            count > 1 and region not in matched_regions
            for region, count in prose_counts.items()
        )
        return (
            count_chars(common)
            >= _PAGE_DUPLICATE_THRESHOLD * count_chars(unique_indices)
            and not lacks_region
        )

    return [
        common
        for common in variants
        if not is_duplicate(unique_indices.intersection(common))
    ] + others


def extract_article_lines(
    lines: Sequence[Line], shared_indices: SharedLineIndices
) -> tuple[list[Line], int]:
    """Return the article lines and the number of template lines removed.

    A neighbour containing all of the page's text is a duplicate and cannot identify the template.
    The *body* is the region with the most unique text. Articles can share quotes and credits, so a
    body line is template only if every neighbour has it; elsewhere one match is enough. Lines marked
    up as an article are never template if their region also has unique text.

    Diffing cannot detect boilerplate that varies between pages, such as adverts and comments, so the
    remaining lines are filtered by markup. This drops lines marked as boilerplate, along with lines
    outside the marked article or, if there is none, link-only lines outside the body.
    """
    content_indices = {idx for idx, line in enumerate(lines) if not line.is_furniture}
    article_indices = {idx for idx in content_indices if lines[idx].in_article}
    neighbours = [
        common
        for common in shared_indices
        if not (article_indices or content_indices).issubset(common)
    ]
    match_counts = Counter(idx for common in neighbours for idx in common)
    num_neighbours = max(len(neighbours), 1)

    region_scores = Counter()
    for idx in content_indices:
        region_scores[lines[idx].region] += len(lines[idx].text) * (
            num_neighbours - match_counts[idx]
        )
    body_region = max(region_scores, key=region_scores.get, default=None)

    def is_template(idx: int, line: Line) -> bool:
        if idx in article_indices:
            return not region_scores[line.region]
        return match_counts[idx] >= (
            num_neighbours if line.region == body_region else 1
        )

    remaining_lines = [
        line for idx, line in enumerate(lines) if not is_template(idx, line)
    ]
    article = [line for line in remaining_lines if not line.is_furniture]
    # Teasers often use article markup too, so trust it only if it covers enough unique text.
    article_score = sum(
        region_scores[region]
        for region in {lines[idx].region for idx in article_indices}
    )
    if 4 * article_score > region_scores[body_region]:
        article = [line for line in article if line.in_article]
    else:
        article = [
            line for line in article if line.region == body_region or not line.is_link
        ]
    return article, len(lines) - len(remaining_lines)


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    common_items = set(left) & set(right)
    positions = [position for position, item in enumerate(left) if item in common_items]
    right = [item for item in right if item in common_items]
    return [
        positions[idx]
        for idx in _compute_lcs_indices([left[pos] for pos in positions], right)
    ]


def _get_content_line_indices(lines: Sequence[Line]) -> set[int]:
    """Return the indices of non-boilerplate lines, limited to the marked article if there is one."""
    content_indices = {idx for idx, line in enumerate(lines) if not line.is_furniture}
    return {idx for idx in content_indices if lines[idx].in_article} or content_indices


def _compare_with_neighbours(
    outlines: DataFrame, neighbours_per_side: int
) -> DataFrame:
    """Find the line indices each page shares with same-path ``variants`` and with ``others``."""
    keys = {
        "id": F.xxhash64("page"),
        "content": F.xxhash64("host", "content"),
        "bare_path": F.xxhash64("host", F.substring_index("path", "?", 1)),
    }
    outlines = outlines.withColumns(keys)
    neighbours = Dimension.stored(
        scratch_table(
            _find_neighbour_pages(outlines.drop("page", "lines"), neighbours_per_side)
        )
    )
    pairs = neighbours.attach_to(outlines, ["content"], "inner").select(
        "page",
        "lines",
        "variants",
        F.posexplode(F.concat("variants", "others")).alias("at", "id"),
    )
    pairs = pairs.withColumn("is_variant", F.col("at") < F.size("variants"))
    neighbour_lines = Dimension.stored(
        outlines.select("id", F.col("lines").alias("theirs"))
    )
    pairs = neighbour_lines.attach_to(pairs, ["id"], "inner")
    pairs = pairs.withColumn(
        "shared", F.arrow_udf(_find_shared_lines, "array<int>")("lines", "theirs")
    )

    def collect_nearest_first(condition: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("at", "shared")))
        )["shared"]

    return pairs.groupBy("page").agg(
        collect_nearest_first(F.col("is_variant")).alias("variants"),
        collect_nearest_first(~F.col("is_variant")).alias("others"),
    )


def _find_neighbour_pages(pages: DataFrame, neighbours_per_side: int) -> DataFrame:
    """Find the ids of the nearest same-path ``variants`` and ``others`` for each ``content`` hash.

    Pages are deduplicated by content and then by path, keeping the first in URL order each time.
    """
    unique_pages = scratch_table(first_row_per_key(pages, ["content"], ["path", "id"]))
    unique_paths = scratch_table(
        first_row_per_key(unique_pages, ["bare_path"], ["path", "id"])
    )
    variants = _find_nearest_in_group(
        unique_pages, "bare_path", neighbours_per_side
    ).withColumnRenamed("ids", "variants")
    others = _find_nearest_in_group(unique_paths, "host", neighbours_per_side).select(
        "bare_path", F.col("ids").alias("others")
    )
    others = Dimension.stored(scratch_table(others))
    return others.attach_to(variants, ["bare_path"], keys_from=unique_pages).drop(
        "bare_path"
    )


def _find_nearest_in_group(
    pages: DataFrame, group_col: str, neighbours_per_side: int
) -> DataFrame:
    """Find the ``ids`` of each page's neighbours with the same ``group_col``, nearest first."""
    numbered = with_row_number(
        pages, "place", [group_col, "path"], ["id"], keys_from=pages
    )
    exploded = numbered.withColumn(
        "step",
        F.explode(F.sequence(F.lit(-neighbours_per_side), F.lit(neighbours_per_side))),
    )
    candidate = F.struct(
        F.abs("step").alias("distance"), "id", "content", "host", "bare_path"
    )
    windows = exploded.groupBy(F.col("place") + F.col("step")).agg(
        F.sort_array(F.collect_list(candidate)).alias("near")
    )
    windows = windows.select(
        "near", F.inline(F.filter("near", lambda x: x["distance"] == 0))
    )
    neighbours = F.filter(
        "near", lambda x: (x["distance"] > 0) & (x[group_col] == F.col(group_col))
    )
    return windows.select("content", "bare_path", neighbours["id"].alias("ids"))


def _build_outlines(pages: pa.Array) -> pa.Array:
    def hash_text(text: str) -> int:
        return xxhash.xxh3_64_intdigest(text.encode()) >> 1

    def build_outline(page: pa.Scalar) -> tuple[list[int], int]:
        lines = extract_text_lines(page.as_py())
        content = "\n".join(
            lines[idx].text for idx in sorted(_get_content_line_indices(lines))
        )
        return [hash_text(line.text) for line in lines], hash_text(content)

    result_type = pa.struct({"lines": pa.list_(pa.int64()), "content": pa.int64()})
    return pa.array(map(build_outline, pages), result_type)


def _find_shared_lines(pages: pa.Array, partners: pa.Array) -> pa.Array:
    def align_pair(page: pa.Scalar, neighbour: pa.Scalar) -> list[int]:
        return longest_common_subsequence(
            page.values.to_numpy().tolist(), neighbour.values.to_numpy().tolist()
        )

    return pa.array(map(align_pair, pages, partners), pa.list_(pa.int32()))


def _extract_articles(
    pages: pa.Array, variants: pa.Array, others: pa.Array, partners: int
) -> pa.Array:
    def extract_article(
        page: pa.Scalar, *neighbour_groups: pa.Scalar
    ) -> tuple[str, int]:
        lines = extract_text_lines(page.as_py())
        shared_indices = exclude_duplicate_pages(
            lines, *(group.as_py() or [] for group in neighbour_groups)
        )
        lines, template_lines = extract_article_lines(lines, shared_indices[:partners])
        return "\n".join(line.text for line in lines), template_lines

    result_type = pa.struct({"text": pa.string(), "template_lines": pa.int64()})
    return pa.array(map(extract_article, pages, variants, others), result_type)


def _compute_lcs_indices(left: list[int], right: list[int]) -> list[int]:
    """Compute a bit-parallel LCS (Hyyrö, 2004), splitting large inputs first (Hirschberg, 1975)."""
    if left == right:
        return list(range(len(left)))
    if len(right) > 1 and len(left) * len(right) > _TABLE_CELLS:
        head = right[: len(right) // 2]
        tail = right[len(right) // 2 :]
        prefix_lengths = _compute_lcs_lengths(left, head)
        suffix_lengths = _compute_lcs_lengths(left[::-1], tail[::-1])[::-1]
        split = max(
            range(len(left) + 1),
            key=lambda idx: prefix_lengths[idx] + suffix_lengths[idx],
        )
        return _compute_lcs_indices(left[:split], head) + [
            split + idx for idx in _compute_lcs_indices(left[split:], tail)
        ]

    rows = list(_iter_lcs_rows(left, right))
    indices, col, row = [], len(left), len(right)
    while col and row:
        if left[col - 1] == right[row - 1]:
            col, row = col - 1, row - 1
            indices.append(col)
        elif rows[row] >> col - 1 & 1:
            col -= 1
        else:
            row -= 1
    return indices[::-1]


def _compute_lcs_lengths(left: list[int], right: list[int]) -> list[int]:
    """Return the LCS length between ``right`` and each prefix of ``left``."""
    (last_row,) = deque(_iter_lcs_rows(left, right), maxlen=1)
    bits = f"{last_row | 1 << len(left):b}"[:0:-1]
    return list(accumulate((bit == "0" for bit in bits), initial=0))


def _iter_lcs_rows(left: list[int], right: list[int]) -> Iterator[int]:
    """Yield a bit vector per prefix of ``right``. Bit i is clear if ``left[i]`` extends the LCS."""
    left_items = np.array(left)
    mask = (1 << len(left)) - 1
    yield (row := mask)
    for item in right:
        matches = row & int.from_bytes(
            np.packbits(left_items == item, bitorder="little"), "little"
        )
        yield (row := (row + matches | row - matches) & mask)
