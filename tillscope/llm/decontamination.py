"""Detect benchmark contamination in documents using spaced seeds, in pure Spark SQL.

A mask such as ``1110111`` selects a subset of the words starting at a position, and their hash is
a seed. Substituting a word at a ``0`` does not change the seed. Seeds shared by a document and a
benchmark item give candidate alignments, which are verified word by word around the hits.

Words are runs of Unicode letters, marks and digits, compared case-insensitively.

Only ``doc_id``, ``item_id`` and ``text`` are read. Null and empty texts never match, nor do items
or documents shorter than the required number of matching words. Texts are never truncated. If
either table is empty, there are no overlaps. Duplicate documents each get a result, duplicate items
count once, and null IDs are treated like any other ID.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
)

from tillscope.llm.rows import (
    broadcast_if_small,
    filter_documents_by_key,
    get_keyed_texts,
    row_key,
    join_by_row_key,
)
from tillscope.scratch import materialize, stored_step

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SeedFamily:
    """Seed masks for overlaps of ``window`` aligned words with up to ``substitutions`` mismatches.

    Positions past the end of either text count as mismatches. The family must be lossless: for any
    placement of mismatches, one of the ``masks`` must fit in the window while avoiding them all.
    Families that could miss an overlap are rejected. The default masks select six words each.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = (
        "1110111",
        "10110111",
        "11101101",
        "1101000111",
        "1110001011",
    )

    def __post_init__(self) -> None:
        if any(
            set(mask) - {"0", "1"} or mask[:1] + mask[-1:] != "11"
            for mask in self.masks
        ):
            raise ValueError("a mask consists of 0 and 1, and begins and ends with 1")
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"no mask survives substitutions at the places {mismatches}"
                )

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [pos for pos, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]


DEFAULT_SEED_FAMILY = SeedFamily()


@stored_step
def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily = DEFAULT_SEED_FAMILY
) -> DataFrame:
    """Return one row per alignment between a document and a benchmark item.

    The columns are ``doc_id, item_id, doc_start, item_start, n_words, n_substituted, row_key``.
    Each row spans the first to the last matching word across all overlaps with the same shift
    between document and item. Start positions are zero-based word indices.
    """
    items = benchmark.select("item_id", _hash_words().alias("words")).where(
        "size(words) > 0"
    )
    items = materialize(
        items.distinct().withColumn("item_no", monotonically_increasing_id())
    )
    item_seeds = materialize(
        _extract_seeds(items, "item_no", family).toDF("item_no", "item_at", "seed")
    )

    texts = get_keyed_texts(documents)
    hits = (
        _extract_seeds(texts.withColumn("words", _hash_words()), "row_key", family)
        .join(broadcast_if_small(item_seeds), "seed")
        .groupBy("row_key", "item_no", (col("at") - col("item_at")).alias("shift"))
        .agg(F.min("item_at").alias("first_hit"), F.max("item_at").alias("last_hit"))
        .groupBy("row_key")
        .agg(
            collect_list(struct("item_no", "shift", "first_hit", "last_hit")).alias(
                "hits"
            )
        )
    )

    shift = col("shift")
    start = greatest(col("first_hit") - family.window + 1, -shift, lit(0))
    slice_len = col("last_hit") + family.window - start
    candidates = (
        join_by_row_key(texts, materialize(hits))
        .select("row_key", "hits", _hash_words().alias("doc_words"))
        .select("row_key", "doc_words", inline("hits"))
        .withColumn("doc_words", F.slice("doc_words", start + shift + 1, slice_len))
        .join(items, "item_no")
        .withColumns(
            {"item_words": F.slice("words", start + 1, slice_len), "item_from": start}
        )
    )
    return _verify_alignments(candidates, family)


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily = DEFAULT_SEED_FAMILY
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, longest_overlap`` (in words) for every input row."""
    overlap_stats = find_overlaps(documents, benchmark, family).groupBy("row_key")
    overlap_stats = overlap_stats.agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("n_words").alias("longest"),
    )
    return (
        documents.select(row_key(documents))
        .join(overlap_stats, "row_key", "left")
        .select(
            "row_key.doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            coalesce("longest", lit(0)).alias("longest_overlap"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily = DEFAULT_SEED_FAMILY
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    return filter_documents_by_key(
        documents, find_overlaps(documents, benchmark, family), "anti"
    )


def _hash_words() -> Column:
    words = regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    return transform(words, lambda word: xxhash64(word))


def _extract_seeds(df: DataFrame, key_col: str, family: SeedFamily) -> DataFrame:
    """Return ``key_col, at, seed`` for each position in ``words`` and each mask that fits there."""

    def hash_seed(mask_idx: int, offsets: list[int]) -> Column:
        seed_words = [get("words", col("at") + offset) for offset in offsets]
        return when(seed_words[-1].isNotNull(), xxhash64(lit(mask_idx), *seed_words))

    seeds = array(
        *(hash_seed(idx, offsets) for idx, offsets in enumerate(family.offsets))
    )
    # With a non-outer explode, Spark would tokenize each text again to check that it has words.
    return (
        df.select(key_col, "words", posexplode_outer("words").alias("at", "word"))
        .select(key_col, "at", explode(seeds).alias("seed"))
        .where(col("seed").isNotNull())
    )


def _verify_alignments(candidates: DataFrame, family: SeedFamily) -> DataFrame:
    """Keep candidates whose ``doc_words`` and ``item_words`` have enough matches in some window."""
    min_matches = family.window - family.substitutions
    matches = col("agreeing")
    valid_starts = col("dense")
    positions = transform(
        "doc_words", lambda word, pos: when(word == get("item_words", pos), pos)
    )
    window_starts = transform(
        matches,
        lambda pos, idx: when(
            get(matches, idx + min_matches - 1) - pos < family.window, idx
        ),
    )
    first_idx = array_min(valid_starts)
    last_idx = array_max(valid_starts) + min_matches - 1
    first_pos = get(matches, first_idx)
    last_pos = get(matches, last_idx)
    return (
        candidates.withColumn(
            "agreeing", F.filter(positions, lambda pos: pos.isNotNull())
        )
        # The explode stops Spark from inlining and recomputing the positions in the next lambda.
        .withColumn("agreeing", explode(array(matches)))
        .withColumn("dense", window_starts)
        .where(first_idx.isNotNull())
        .select(
            "row_key.doc_id",
            "item_id",
            (col("item_from") + col("shift") + first_pos).alias("doc_start"),
            (col("item_from") + first_pos).alias("item_start"),
            (last_pos - first_pos + 1).alias("n_words"),
            (last_pos - first_pos - last_idx + first_idx).alias("n_substituted"),
            "row_key",
        )
    )
