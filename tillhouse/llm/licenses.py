"""Detect each file's licence, either declared in its text or inherited from a licence file.

A notice may be a header, a footer or an entire licence file, so every sentence, line and paragraph,
as well as the full text, is compared with the templates by cosine similarity of sparse TF-IDF
vectors. Notices are often line-wrapped, so multi-line sentences and runs of lines that use the
template vocabulary are compared too. A file that declares no licence inherits from the nearest
ancestor directory that has a licence file.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import pack_row_struct, unpack_row_struct, with_text_fields
from tillhouse.llm.license_notices import ALL_RIGHTS_RESERVED, build_default_templates
from tillhouse.llm.ragged import Ragged
from tillhouse.llm.words import ALPHANUMERIC, Words
from tillhouse.operators.first_row import first_row_per_key
from tillhouse.operators.lookup import join_dimension
from tillhouse.storage.scratch import scratch_table

# (licence identifier, notice text) pairs.
Templates = Sequence[tuple[str, str]]

LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)(-[\w.-]+|\.(txt|md|rst|lesser))?$"
)

_PASSAGE_BATCH_SIZE = 2048
_PREFILTER_SIZE = 2**16
# A line may belong to a notice if its ratio of in-vocabulary words exceeds a threshold. The lower
# one allows for names and years, and the higher one separates a notice from adjacent English prose.
_NOTICE_RATIO_THRESHOLDS = (0.5, 0.8)


def scan_licenses(
    files: DataFrame, templates: Templates | None = None, min_similarity: float = 0.8
) -> DataFrame:
    """Replace each file's ``text`` with its declared licences and the effective one for its ``path``.

    See ``detect_declared_licenses`` and ``inherit_licenses`` for the output columns. Texts are read
    once and never shuffled.
    """
    declared = detect_declared_licenses(files, templates, min_similarity)
    return inherit_licenses(scratch_table(declared.drop("text")))


def detect_declared_licenses(
    files: DataFrame, templates: Templates | None = None, min_similarity: float = 0.8
) -> DataFrame:
    """Add the licence declared in each ``text`` as ``stated``, along with its cosine ``similarity``.

    Each passage is matched to its nearest template, and ``all_stated`` lists every matched licence
    by descending similarity, then by name. "All rights reserved" ranks last because it often
    precedes an actual licence. Unmatched texts, including null or empty ones, get nulls and an
    empty list.
    """
    matcher = TemplateMatcher(templates or build_default_templates(), min_similarity)
    schema = "stated string, similarity double, all_stated array<string>"
    return with_text_fields(files, matcher.match, schema)


def inherit_licenses(
    files: DataFrame, license_file_pattern: str = LICENSE_FILE_PATTERN
) -> DataFrame:
    """Add the effective ``license`` for each ``path``, and the file it is ``inherited_from``.

    A file's own ``stated`` licence takes precedence. Otherwise it inherits from the licence file in
    its own directory or the nearest ancestor, with ties broken by highest ``similarity``, then path,
    then licence. Licence files that declare no licence are ignored. Paths are split on slashes,
    ignoring empty and ``.`` segments. A null path inherits nothing, and duplicate rows are preserved.
    """
    parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    folder = F.array_join(
        F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), "/"
    )
    rows = pack_row_struct(
        files, folder=folder, name=F.try_element_at(parts, F.lit(-1))
    )

    license_files = rows.where(
        F.col("name").rlike(license_file_pattern) & F.col("row.stated").isNotNull()
    )
    license_files = license_files.selectExpr(
        "folder AS ancestor",
        "-row.similarity AS doubt",
        "row.path AS grantor",
        "row.stated AS granted",
    )
    license_files = first_row_per_key(
        license_files, ["ancestor"], ["doubt", "grantor", "granted"]
    ).drop("doubt")

    folders = scratch_table(rows.select("folder").distinct())
    ancestors = F.posexplode(_ancestor_directories(F.col("folder"))).alias(
        "steps", "ancestor"
    )
    folder_ancestors = folders.select("folder", ancestors)
    nearest_licenses = first_row_per_key(
        join_dimension(folder_ancestors, license_files, ["ancestor"], "inner"),
        ["folder"],
        ["steps"],
    )

    rows = join_dimension(
        rows, nearest_licenses.select("folder", "grantor", "granted"), ["folder"]
    )
    declared = F.col("row.stated")
    inherited_from = F.when(declared.isNull(), F.col("grantor"))
    return unpack_row_struct(
        rows, license=F.coalesce(declared, "granted"), inherited_from=inherited_from
    )


class TemplateMatcher:
    """Matches texts against TF-IDF template vectors. IDF treats each licence as one document."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_similarity: float):
        names, texts = zip(*templates)
        self.min_similarity = min_similarity
        self.licenses, self.license_of = np.unique(names, return_inverse=True)
        words = Words.of(pa.array(texts), ALPHANUMERIC).hashes()
        self.terms, term_ids = np.unique(words.values, return_inverse=True)
        self.screen = np.isin(np.arange(_PREFILTER_SIZE), self.terms % _PREFILTER_SIZE)

        has_term = np.zeros((len(self.licenses), len(self.terms)), bool)
        has_term[self.license_of[words.owners], term_ids] = True
        self.weights = 1 + np.log((1 + len(self.licenses)) / (1 + has_term.sum(axis=0)))
        # Use the mean weight so that out-of-vocabulary years and copyright holders do not dominate.
        self.unknown_weight = self.weights[term_ids].mean()
        self.vectors = self._unit_vectors(words.holding(term_ids), np.zeros(len(words)))

    def match(self, texts: pa.Array) -> dict:
        """Return the licences declared in each text."""
        words = Words.of(texts, ALPHANUMERIC)
        hashes = words.hashes().values
        in_vocab_indices = np.flatnonzero(self.screen[hashes.astype(np.uint16)])
        term_ids = np.searchsorted(self.terms[:-1], hashes[in_vocab_indices])
        in_vocab_indices, term_ids = (
            array[self.terms[term_ids] == hashes[in_vocab_indices]]
            for array in (in_vocab_indices, term_ids)
        )

        best_scores = np.zeros((len(texts), len(self.licenses)))
        for bounds in _find_passage_boundaries(words, in_vocab_indices):
            passages = Ragged(term_ids, np.searchsorted(in_vocab_indices, bounds))
            for passage_indices, similarities in self._cosines(
                passages, np.diff(bounds) - passages.sizes
            ):
                text_indices = (
                    np.searchsorted(
                        words.starts.bounds, bounds[passage_indices], "right"
                    )
                    - 1
                )
                license_indices = self.license_of[similarities.argmax(axis=1)]
                np.maximum.at(
                    best_scores,
                    (text_indices, license_indices),
                    similarities.max(axis=1),
                )
        return self._ranked(best_scores)

    def _cosines(
        self, passages: Ragged, oov_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of passage indices and their cosine similarities to all templates.

        Passages with too many out-of-vocabulary (OOV) words to reach ``min_similarity`` are skipped.
        """
        in_vocab_squared_norms = passages.holding(
            self.weights[passages.values] ** 2
        ).reduce(np.add)
        squared_norms = in_vocab_squared_norms + oov_counts * self.unknown_weight**2
        can_match = in_vocab_squared_norms >= self.min_similarity**2 * squared_norms
        candidates = np.flatnonzero(can_match & (passages.sizes > 1))
        for start in range(0, len(candidates), _PASSAGE_BATCH_SIZE):
            batch = candidates[start : start + _PASSAGE_BATCH_SIZE]
            vectors = self._unit_vectors(passages.take(batch), oov_counts[batch])
            # Require two distinct terms to avoid false positives: "mit" is also German for "with".
            is_phrase = np.count_nonzero(vectors, axis=1) > 1
            yield batch[is_phrase], (vectors[is_phrase] @ self.vectors.T).round(9)

    def _unit_vectors(self, passages: Ragged, oov_counts: np.ndarray) -> np.ndarray:
        """Build L2-normalised TF-IDF vectors, using square-root term frequency to dampen repeats."""
        counts = np.zeros((len(passages), len(self.terms)))
        np.add.at(counts, (passages.owners, passages.values), 1)
        norms = np.sqrt(counts @ self.weights**2 + oov_counts * self.unknown_weight**2)
        return np.sqrt(counts) * self.weights / np.maximum(norms, 1e-9)[:, None]

    def _ranked(self, best_scores: np.ndarray) -> dict:
        matches_by_text = [[] for _ in best_scores]
        for text_index, license_index in np.argwhere(
            best_scores >= self.min_similarity
        ):
            matches_by_text[text_index].append(
                (
                    str(self.licenses[license_index]),
                    best_scores[text_index, license_index],
                )
            )
        for matches in matches_by_text:
            matches.sort(key=lambda match: (match[0] == ALL_RIGHTS_RESERVED, -match[1]))
        top_matches = [
            matches[0] if matches else (None, None) for matches in matches_by_text
        ]
        names = [[name for name, _ in matches] for matches in matches_by_text]
        return {
            "stated": pa.array([name for name, _ in top_matches], pa.string()),
            "similarity": pa.array(
                [similarity for _, similarity in top_matches], pa.float64()
            ),
            "all_stated": pa.array(names, pa.list_(pa.string())),
        }


def _find_passage_boundaries(
    words: Words, in_vocab_indices: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield passage boundaries, as word offsets, for each segmentation strategy.

    A notice or the text before it may not end in a full stop, so one strategy splits around each
    run of lines whose words are mostly in the template vocabulary.
    """
    data = np.frombuffer(words.data, np.uint8)
    starts = words.starts.values
    line_starts = np.searchsorted(starts, np.flatnonzero(data == ord("\n")))
    paragraph_starts = line_starts[1:][line_starts[1:] == line_starts[:-1]]
    periods = np.flatnonzero(data == ord("."))
    sentence_starts = np.searchsorted(
        starts, periods[np.isin(data[periods + 1], list(b" \t\r\n"))]
    )

    def merge_boundaries(*offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(starts) + 1, bool)
        is_boundary[np.concatenate(offsets)] = True
        return np.flatnonzero(is_boundary)

    text_bounds = merge_boundaries(words.starts.bounds)
    paragraph_bounds = merge_boundaries(text_bounds, paragraph_starts)
    line_bounds = merge_boundaries(text_bounds, line_starts)
    in_vocab_ratios = np.diff(np.searchsorted(in_vocab_indices, line_bounds)) / np.diff(
        line_bounds
    )
    run_bounds = [
        merge_boundaries(
            paragraph_bounds, line_bounds[1:-1][np.diff(in_vocab_ratios > threshold)]
        )
        for threshold in _NOTICE_RATIO_THRESHOLDS
    ]
    yield text_bounds
    for bounds in (paragraph_bounds, *run_bounds, line_bounds):
        yield bounds
        yield merge_boundaries(bounds, sentence_starts)


def _ancestor_directories(folder: Column) -> Column:
    """Return ``folder`` and its ancestors, nearest first. The root is the empty string."""
    depth = F.when(folder == "", 0).otherwise(F.size(F.split(folder, "/")))
    depths = F.sequence(depth, F.lit(0), F.lit(-1))
    return F.transform(
        depths, lambda n: F.call_function("substring_index", folder, F.lit("/"), n)
    )
