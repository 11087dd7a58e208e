"""Detect each file's license from its text, falling back to the nearest enclosing license file."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.llm.arrays import (
    parent_indices_at,
    offsets_to_parent_indices,
    expand_ranges,
    run_offsets,
)
from hourbook.llm.corpus import (
    BATCH_BYTES,
    map_text_batches,
    prepare_session,
    materialize_compact,
    sanitized_text,
)
from hourbook.llm.license_templates import RIGHTS_RESERVED, TEMPLATES, UNRECOGNIZED
from hourbook.llm.texts import split_batches_by_bytes
from hourbook.llm.words import DIGIT, Words, lookup_hash_indices
from hourbook.operators.skew import lookup_join
from hourbook.parameters import require_positive

# Matches the names of directory-level license files, such as LICENSE-MIT or COPYING.txt.
LICENSE_FILE_PATTERN = (
    r"(?i)^(un)?(licen[cs]e|copying)([-_][\w-]+(\.\d+)*)?(\.(txt|md|rst|lesser|lib))?$"
)

# A term is a word hash truncated to this many bits. Document frequencies are counted in coarser
# hash buckets, which caps the IDF table at 4 MiB regardless of corpus size.
_TERM_BITS = 40
_NUM_TERM_BUCKETS = 1 << 20

# Sentence-ending punctuation, and the maximum length of an abbreviation such as "v." or "ver.".
_SENTENCE_TERMINATORS = [ord(char) for char in ".!?;。！？；"]
_ABBREVIATION_CHARS = 3

_FINDINGS_SCHEMA = (
    "doc_id long, path string, license string, similarity double, line long"
)


def scan_licenses(
    files: DataFrame,
    *,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    least_similarity: float = 0.75,
) -> DataFrame:
    """Detect the license of each row in ``files`` (``doc_id``, ``path``, ``text``).

    Every sentence, line, paragraph and full text is compared with ``templates``, a sequence of
    (license, text) pairs, by TF-IDF cosine similarity. This detects headers, footers and license
    files, as well as inline notices. A file that declares no license inherits from the nearest
    enclosing directory with a license file. If that license file is not recognized, the file
    inherits ``NOASSERTION`` rather than a license from a higher directory.

    Each row has ``doc_id``, ``path``, ``license``, ``origin`` ("declared" or "inherited"), and the
    ``similarity``, ``source_path`` and ``line`` of the evidence; the last five are null if there is
    none. The highest similarity is chosen, with ties broken by the earlier line, template or path.

    A null or empty text declares no license, and a file with a null path inherits none. Ids are
    passed through, so they may be null, and duplicate rows each get a result. Other columns are
    ignored, and empty input returns an empty result.
    """
    require_positive(least_similarity=least_similarity, templates=len(templates))
    spark = files.sparkSession
    prepare_session(spark)
    files = files.select(
        F.col("doc_id").cast("long"), F.col("path").cast("string"), sanitized_text()
    )
    index_broadcast = spark.sparkContext.broadcast(
        TemplateIndex(templates, _compute_idf(files), least_similarity)
    )
    return _inherit_directory_licenses(
        materialize_compact(
            map_text_batches(
                files,
                lambda batch: index_broadcast.value.identify(batch),
                _FINDINGS_SCHEMA,
            )
        )
    )


def _count_terms(
    words: Words, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage index, term and term frequency for each distinct term in each passage."""
    terms = words.hashes >> (64 - _TERM_BITS)
    keys = np.sort(
        offsets_to_parent_indices(offsets).view(np.uint64) << _TERM_BITS | terms
    )
    key_offsets = run_offsets(keys)
    keys = keys[key_offsets[:-1]]
    terms = keys & ((1 << _TERM_BITS) - 1)
    return (
        (keys >> _TERM_BITS).view(np.int64),
        terms.view(np.int64),
        np.diff(key_offsets),
    )


def _find_sentence_starts(words: Words) -> np.ndarray:
    """Return the indices of words that follow a sentence terminator.

    The periods in "2.0", "a.txt" and "v. 3" do not end a sentence.
    """
    terminators = np.flatnonzero(np.isin(words.chars, _SENTENCE_TERMINATORS))
    next_words = words.starts.searchsorted(terminators)
    in_bounds = (next_words > 0) & (next_words < len(words))
    terminators = terminators[in_bounds]
    next_words = next_words[in_bounds]
    prev_starts = words.starts[next_words - 1]
    prev_ends = words.ends[next_words - 1]
    is_infix = (terminators < prev_ends) | (words.starts[next_words] == prev_ends + 1)
    is_abbreviation = (prev_ends - prev_starts <= _ABBREVIATION_CHARS) & (
        words.kinds[next_words - 1] != DIGIT
    )
    continues_sentence = is_infix | (
        is_abbreviation & (words.kinds[next_words] == DIGIT)
    )
    return next_words[~(continues_sentence & (words.chars[terminators] == ord(".")))]


def _get_term_buckets(terms: np.ndarray) -> np.ndarray:
    return terms & (_NUM_TERM_BUCKETS - 1)


def _compute_idf(files: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term bucket across all files."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra bucket at the end holds the total file count.
        counts = np.zeros(_NUM_TERM_BUCKETS + 1, np.int64)
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            words = Words(batch["text"].to_pylist())
            np.add.at(
                counts, _get_term_buckets(_count_terms(words, words.offsets)[1]), 1
            )
            counts[-1] += len(batch)
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "files": counts[counts > 0]}
        )

    partial_counts = files.select("text").mapInArrow(
        count_doc_frequencies, "slot long, files long"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("files").alias("files")).toArrow()
    counts = np.zeros(_NUM_TERM_BUCKETS + 1)
    counts[totals["slot"].to_numpy()] = totals["files"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1])).clip(0)).astype(np.float32)


class TemplateIndex:
    """Inverted index of normalized template vectors, with (template, weight) postings per term."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        idf: np.ndarray,
        least_similarity: float,
    ) -> None:
        self._licenses = np.array([name for name, _ in templates], object)
        self._rarity, self._least = idf, least_similarity
        words = Words([text for _, text in templates])
        template_indices, terms, weights = self._unit_vectors(words, words.offsets)
        term_order = np.argsort(terms, kind="stable")
        self._offsets = run_offsets(terms[term_order])
        self._terms = terms[term_order][self._offsets[:-1]]
        self._templates = template_indices[term_order]
        self._weights = weights[term_order]

    def identify(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Replace each ``text`` with its best match: ``license``, ``similarity`` and ``line``."""
        words = Words(batch["text"].to_pylist())
        line_breaks = np.flatnonzero(words.chars == ord("\n"))
        line_bounds = words.starts.searchsorted(line_breaks)
        # A line with no words, such as a lone comment marker, ends a paragraph.
        paragraph_bounds = np.union1d(
            line_bounds[1:][np.diff(line_bounds) == 0], words.offsets
        )
        # A sentence may span a line break, or end at one without punctuation.
        sentence_starts = _find_sentence_starts(words)
        sentence_segmentations = np.append(
            paragraph_bounds, sentence_starts
        ), np.append(line_bounds, sentence_starts)
        segmentations = (
            *sentence_segmentations,
            line_bounds,
            paragraph_bounds,
            words.offsets,
        )
        matches = [self._matches(words, np.unique(bounds)) for bounds in segmentations]
        first_words, template_indices, similarities = map(np.concatenate, zip(*matches))

        rows = parent_indices_at(words.offsets, first_words)
        is_rights_reserved = self._licenses[template_indices] == RIGHTS_RESERVED
        rank_order = np.lexsort(
            (template_indices, first_words, -similarities, is_rights_reserved, rows)
        )
        best_matches = rank_order[run_offsets(rows[rank_order])[:-1]]
        match_indices = np.full(len(batch), -1)
        match_indices[rows[best_matches]] = best_matches
        match_indices = pa.array(match_indices, mask=match_indices < 0)

        line_offsets = line_breaks.searchsorted(words.text_starts[rows])
        line_numbers = (
            line_breaks.searchsorted(words.starts[first_words]) - line_offsets + 1
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "path": batch["path"],
                "license": pa.array(self._licenses[template_indices], pa.string()).take(
                    match_indices
                ),
                "similarity": pa.array(similarities).take(match_indices),
                "line": pa.array(line_numbers).take(match_indices),
            }
        )

    def _unit_vectors(
        self, words: Words, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        passages, terms, counts = _count_terms(words, offsets)
        weights = (1 + np.log(counts)) * self._rarity[_get_term_buckets(terms)]
        return (
            passages,
            terms,
            weights / np.sqrt(np.bincount(passages, weights**2))[passages],
        )

    def _matches(
        self, words: Words, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, template and cosine of each passage-template match."""
        passages, terms, weights = self._unit_vectors(words, offsets)
        terms = lookup_hash_indices(terms, self._terms)
        candidates = np.flatnonzero(terms >= 0)
        # Prune early: a vector's norm over the template terms is an upper bound on its cosine.
        upper_bounds = np.sqrt(
            np.bincount(passages[candidates], weights[candidates] ** 2)
        )
        candidates = candidates[
            upper_bounds.round(6)[passages[candidates]] >= self._least
        ]

        posting_counts = np.diff(self._offsets)[terms[candidates]]
        postings = expand_ranges(self._offsets[terms[candidates]], posting_counts)
        candidates = candidates.repeat(posting_counts)
        pairs, pair_indices, shared_term_counts = np.unique(
            passages[candidates] * len(self._licenses) + self._templates[postings],
            return_inverse=True,
            return_counts=True,
        )
        products = weights[candidates] * self._weights[postings]
        cosines = np.bincount(pair_indices, products).astype(float).round(6)
        # A single shared word, such as a "License" heading, is not a license declaration.
        is_match = (cosines >= self._least) & (shared_term_counts > 1)
        passages, template_indices = np.divmod(pairs[is_match], len(self._licenses))
        return offsets[passages], template_indices, cosines[is_match]


def _inherit_directory_licenses(findings: DataFrame) -> DataFrame:
    """Resolve the nearest license file for each distinct directory, then join back to the files."""
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    is_license_file = F.try_element_at(path_parts, F.lit(-1)).rlike(
        LICENSE_FILE_PATTERN
    )
    declared_license = F.coalesce("license", F.when(is_license_file, UNRECOGNIZED))
    evidence = F.struct(
        declared_license.alias("license"),
        "similarity",
        F.col("path").alias("source_path"),
        "line",
    )
    files = findings.select(
        "doc_id",
        "path",
        F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
            "directory"
        ),
        is_license_file.alias("is_license_file"),
        F.when(declared_license.isNotNull(), evidence).alias("own"),
    )

    def first_evidence_by(*sort_keys: Column | str) -> Column:
        return F.min_by("own", F.struct(*sort_keys))

    directory_licenses = (
        files.filter("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(
            first_evidence_by(
                -F.coalesce("own.similarity", F.lit(0.0)), "path", "own"
            ).alias("own")
        )
    )
    depths = F.sequence(F.lit(0), F.size("directory"))
    ancestors = F.transform(depths, lambda depth: F.slice("directory", 1, depth))
    directories = files.select("directory").dropna().distinct()
    inherited_licenses = (
        lookup_join(
            directories.withColumn("ancestor", F.explode(ancestors)),
            directory_licenses,
            "ancestor",
        )
        .groupBy("directory")
        .agg(first_evidence_by(-F.size("ancestor")).alias("inherited"))
    )
    origin = F.when(F.isnotnull("own"), "declared").when(
        F.isnotnull("inherited"), "inherited"
    )
    return (
        lookup_join(files, inherited_licenses, "directory", "left")
        .withColumn("evidence", F.coalesce("own", "inherited"))
        .select("doc_id", "path", origin.alias("origin"), "evidence.*")
        .select(
            "doc_id", "path", "license", "origin", "similarity", "source_path", "line"
        )
    )
