"""Line-level fuzzy deduplication by edit distance, using only built-in DataFrame functions.

Matching uses a segment-partition similarity join (Li, Deng, Wang and Feng, "Pass-Join"). If a line is split into
``max_edits + 1`` segments, at least one is unchanged after ``max_edits`` edits and stays near its original position.
Segments are indexed, each line probes the index with a few substrings, and only the candidate pairs are verified.
The result is exact.

Templated lines share most segments, which creates hot keys. These are partitioned again at the positions where their
lines differ. A semi join stops at each line's first match, so candidate pairs are never materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake_atlas.llm.corpus import pack_keyed_rows, select_keyed_texts, let
from uptake_atlas.llm.edit_distance import (
    MAX_SUPPORTED_EDITS,
    bigram_parity_signature,
    passes_parity_filter,
    within_edit_distance,
)
from uptake_atlas.operators.frames import with_column_no_pushdown
from uptake_atlas.operators.joins import SALT_COLUMN, bloom_prefilter, salt_join_sides
from uptake_atlas.workspace import materialise

MAX_EDITS = 2
MIN_CHARS = 20
CROWD_LINES = 200

_WHITESPACE = " \t\r\n"
# A pair of hashes identifies a line wherever its text is not needed.
_DIGEST_COLUMNS = ["hash", "rehash"]
_LINES_PER_SALT = 4000


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return ``(row_key, line_no)`` for each line that duplicates an earlier line in the same or an earlier document.

    Lines are split on line feeds and numbered from 0. Two lines of at least ``min_chars`` characters may differ by
    ``max_edits`` edits. Shorter lines must match exactly, as a few edits would change their meaning. Blank lines are
    never duplicates. Duplicate input rows are treated as one document, not as copies of each other.
    """
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS or min_chars <= max_edits:
        raise ValueError(
            f"max_edits must lie between 0 and {MAX_SUPPORTED_EDITS}, and below min_chars."
        )
    # Any match of equal or shorter length has one of these two segment widths.
    min_match_length = F.greatest(F.col("length") - max_edits, F.lit(min_chars))
    length_by_width_col = {"width": F.col("length"), "least_width": min_match_length}
    lines = _explode_lines(docs).withColumns(
        {
            name: _segment_width(length, max_edits)
            for name, length in length_by_width_col.items()
        }
    )
    keys = F.when(F.col("length") >= min_chars, _keys(max_edits, shifted=True))
    occurrences = materialise(
        lines.select("place", *_DIGEST_COLUMNS, keys.alias("keys"))
    )
    shared_keys, candidate_hashes = _find_shared_keys(occurrences)
    candidates = (
        bloom_prefilter(lines, candidate_hashes, "hash")
        .groupBy(*_DIGEST_COLUMNS, "line", "length", *length_by_width_col)
        .agg(_first_occurrence())
    )
    candidates = candidates.join(candidate_hashes, "hash", "left_semi").withColumn(
        "parities", bigram_parity_signature(F.col("line"))
    )
    near_duplicates = _find_near_duplicate_lines(
        materialise(candidates), shared_keys, max_edits
    )

    # Exact duplicates keep their first occurrence; near duplicates of an earlier line keep none.
    exact_duplicates = (
        occurrences.groupBy(*_DIGEST_COLUMNS)
        .agg(_first_occurrence(), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicate_digests = materialise(
        exact_duplicates.join(near_duplicates, _DIGEST_COLUMNS, "full")
    )
    candidate_occurrences = bloom_prefilter(
        occurrences.drop("keys"), duplicate_digests, "hash"
    )
    duplicates = candidate_occurrences.join(duplicate_digests, _DIGEST_COLUMNS).filter(
        "is_echo OR place != first"
    )
    return duplicates.select("place.*").distinct()


def dedupe_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``text`` with duplicate lines removed, ``n_removed`` and ``removed_lines`` for each row.

    A text with no duplicate lines is returned unchanged, even if null. If all its lines are removed, it becomes empty.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    return _clean_documents(docs, max_edits, min_chars).select(
        "row_key.doc_id",
        "text",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
    )


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove duplicate lines from ``text`` and drop any documents left blank as a result."""
    retained_docs = _clean_documents(docs, max_edits, min_chars).filter(
        (F.size("removed_lines") == 0) | ~_is_blank("text")
    )
    return retained_docs.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _clean_documents(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    removed_lines = F.col("removed_lines")
    line_numbers = F.sort_array(F.collect_list("line_no")).alias("removed_lines")
    removals = materialise(
        find_duplicate_lines(docs, max_edits, min_chars)
        .groupBy("row_key")
        .agg(line_numbers)
    )

    def join_retained_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(
            F.transform(retained_indices, lambda i: F.get(lines, i)), "\n"
        )

    original_text = F.col("row.text").cast("string")
    text = F.when(removed_lines.isNull(), original_text).otherwise(
        let(F.split(original_text, "\n"), join_retained_lines)
    )
    cleaned = with_column_no_pushdown(
        pack_keyed_rows(docs).join(removals, "row_key", "left"), "text", text
    )
    return cleaned.withColumn("removed_lines", F.coalesce(removed_lines, F.array()))


def _explode_lines(docs: DataFrame) -> DataFrame:
    exploded = select_keyed_texts(docs).select(
        "row_key", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line")
    )
    derived_cols = {
        "length": F.length("line"),
        "hash": F.xxhash64("line"),
        "rehash": F.xxhash64(F.lit(1), "line"),
    }
    lines = exploded.filter(~_is_blank("line")).select(
        F.struct("row_key", "line_no").alias("place"), "line"
    )
    return lines.withColumns(derived_cols)


def _is_blank(col_name: str) -> Column:
    return F.ltrim(col_name, F.lit(_WHITESPACE)) == ""


def _first_occurrence() -> Column:
    return F.min("place").alias("first")


def _find_shared_keys(occurrences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the keys shared by distinct lines, and those lines' hashes. Most lines share none and skip the shuffle."""
    entries = occurrences.select("hash", F.explode("keys").alias("key"))
    shared_keys = materialise(
        entries.groupBy("key")
        .agg((F.min("hash") != F.max("hash")).alias("shared"))
        .filter("shared")
    )
    shared_entries = bloom_prefilter(entries, shared_keys, "key").join(
        shared_keys, "key", "left_semi"
    )
    return shared_keys, materialise(shared_entries.select("hash").distinct())


def _find_near_duplicate_lines(
    candidates: DataFrame, shared_keys: DataFrame, max_edits: int
) -> DataFrame:
    """Return the digests of distinct lines that are within ``max_edits`` edits of an earlier line."""

    def explode_keys(shifted: bool) -> DataFrame:
        keys = F.explode(_keys(max_edits, shifted)).alias("key")
        return bloom_prefilter(
            candidates.select(
                keys, *_DIGEST_COLUMNS, "line", "length", "parities", "first"
            ),
            shared_keys,
            "key",
        )

    def split_hot_keys(shifted: bool) -> DataFrame:
        keys = F.when(F.col("cuts").isNull(), F.array("key")).otherwise(
            _subsegment_keys(max_edits, shifted)
        )
        return (
            explode_keys(shifted)
            .join(split_points, "key", "left")
            .withColumn("key", F.explode_outer(keys))
            .drop("cuts")
        )

    split_points = _hot_key_split_points(explode_keys(shifted=False), max_edits)
    probes, index = salt_join_sides(
        split_hot_keys(shifted=True),
        split_hot_keys(shifted=False),
        ["key"],
        _LINES_PER_SALT,
    )
    probe_line = F.col("own.line")
    index_line = F.col("other.line")
    length_diff = F.col("own.length") - F.col("other.length")
    shorter = F.when(length_diff < 0, probe_line).otherwise(index_line)
    longer = F.when(length_diff < 0, index_line).otherwise(probe_line)
    is_candidate = (
        (F.abs(length_diff) <= max_edits)
        & passes_parity_filter(
            F.col("own.parities"),
            F.col("other.parities"),
            F.abs(length_diff),
            max_edits,
        )
        & (F.col("other.first") < F.col("own.first"))
    )
    key_conditions = [
        F.col(f"own.{name}") == F.col(f"other.{name}") for name in ("key", SALT_COLUMN)
    ]
    is_match = F.when(is_candidate, within_edit_distance(shorter, longer, max_edits))
    near_duplicates = probes.alias("own").join(
        index.alias("other").hint("merge"), [*key_conditions, is_match], "left_semi"
    )
    return near_duplicates.select(
        *_DIGEST_COLUMNS, F.lit(True).alias("is_echo")
    ).distinct()


def _hot_key_split_points(index: DataFrame, max_edits: int) -> DataFrame:
    """Return ``(key, cuts)`` for each hot key, where ``cuts`` are quantiles of the positions at which its lines differ.

    The choice of split points does not affect the result, so they are estimated from a sample of the lines.
    """
    hot_keys = index.groupBy("key").agg(
        F.count("*").alias("lines"), F.min_by("line", "hash").alias("model")
    )
    hot_keys = materialise(hot_keys.filter(F.col("lines") > CROWD_LINES))
    hot_key_lines = (
        bloom_prefilter(index, hot_keys, "key")
        .join(hot_keys, "key")
        .filter("length = length(model)")
    )
    sample = hot_key_lines.filter(F.pmod("rehash", "lines") < CROWD_LINES)
    mismatch_mask = F.zip_with(
        F.split("line", ""), F.split("model", ""), lambda left, right: left != right
    )
    mismatch_positions = sample.select(
        "key", F.posexplode(mismatch_mask).alias("place", "differs")
    ).filter("differs")
    quantiles = [segment / (max_edits + 1) for segment in range(max_edits + 1)]
    return materialise(
        mismatch_positions.groupBy("key").agg(
            F.percentile_approx(F.col("place") + 1, quantiles).alias("cuts")
        )
    )


def _subsegment_keys(max_edits: int, shifted: bool) -> Column:
    """Like :func:`_segment_keys`, but scoped to one ``key``, splitting the line at all of its ``cuts`` but the first."""
    keys = []
    for segment in range(max_edits + 1):
        start = F.col("cuts")[segment] if segment else F.lit(0)
        width = (
            F.col("cuts")[segment + 1] - start
            if segment < max_edits
            else F.col("length")
        )
        for shift in range(-segment, segment + 1) if shifted else [0]:
            keys.append(
                F.xxhash64(
                    "key", F.lit(segment), F.substr("line", start + (shift + 1), width)
                )
            )
    return F.array(*keys)


def _segment_width(length: Column, max_edits: int) -> Column:
    """Return the segment width, truncated to four significant bits so that similar lengths share one index."""
    base_width = F.floor(length / (max_edits + 1))
    step = F.pow(F.lit(2), F.greatest(F.floor(F.log2(base_width)) - 3, F.lit(0))).cast(
        "long"
    )
    return (base_width - base_width % step).cast("int")


def _keys(max_edits: int, shifted: bool) -> Column:
    """Return a line's :func:`_segment_keys` for both widths. Matching lines share a key at the shorter line's width."""
    width = F.col("width")
    min_width = F.col("least_width")
    min_width_keys = F.when(
        min_width < width, _segment_keys(min_width, max_edits, shifted)
    ).otherwise(F.array())
    return F.concat(_segment_keys(width, max_edits, shifted), min_width_keys)


def _segment_keys(width: Column, max_edits: int, shifted: bool) -> Column:
    """Hash the line's segments or, if ``shifted``, the substrings at every offset a segment could have moved to.

    At least one unchanged segment has no more edits on either side than it has segments on that side. Each segment is
    therefore anchored to the nearer end of the line, and shifts by at most the number of segments on that side.
    """
    keys = []
    for n_before in range(max_edits + 1):
        n_after = max_edits - n_before
        start = (
            n_before * width
            if n_before <= n_after
            else F.col("length") - (n_after + 1) * width
        )
        max_shift = min(n_before, n_after) if shifted else 0
        for shift in range(-max_shift, max_shift + 1):
            keys.append(
                F.xxhash64(
                    F.lit(n_before), F.substr("line", start + (shift + 1), width)
                )
            )
    return F.array(*keys)
