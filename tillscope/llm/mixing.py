"""Mix sources to target weights using systematic sampling.

Handles high-cardinality and heavily skewed sources: they are never collected to the driver, and no
window is partitioned by source alone.

Only ``doc_id``, ``text`` and ``source`` are read. A null source is treated as a separate source,
and a null id as an ordinary id. A null or blank text has size 0 and is never sampled. Texts are
never truncated. Rows that are identical in all three columns are sampled together and get the same
number of copies. Ties in document size are broken by a seeded hash. Empty input produces an empty
mix.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillscope.llm.rows import broadcast_if_small, row_key, with_grouped_running_sum
from tillscope.llm.words import WORD_PATTERN
from tillscope.operators.partitioning import repartition_small_input
from tillscope.operators.ranking import compute_running_totals
from tillscope.scratch import materialize, stored_step

Weights = Sequence[int] | Mapping[str | None, int]

# Expected copy counts are fixed-point (units of 1 / _FIXED_POINT_ONE), so prefix sums are exact.
_FRACTION_BITS = 24
_FIXED_POINT_ONE = 1 << _FRACTION_BITS


@stored_step
def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns ``doc_id, size, source_size, target, taken, copies, source, row_key`` for every row.
    Sizes, targets and ``taken`` are word counts. ``weights`` are integers, given either as a
    mapping by source (unlisted sources get 0) or as a sequence cycled over the sources in code
    point order, nulls last. A budget of ``budget_share`` times the total word count is allocated
    by weight. Each target is capped at ``max_epochs`` times the source's size, and the excess is
    redistributed to the other sources.

    A document's expected copy count is ``target / source_size``, and its actual count is that value
    rounded up or down. Expected counts are cumulatively summed within the source and shifted by an
    offset that depends only on ``seed`` and the source. A document is sampled once for each integer
    its interval of the sum crosses. Documents are sorted by size, so the words sampled from a
    source differ from its target by less than the size of its largest document.
    """
    docs = repartition_small_input(documents.select("doc_id", "text", "source"))
    source_key = struct(
        col("source").isNull().alias("is_null"), col("source").alias("name")
    )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    sampling_units = materialize(
        docs.select(
            row_key(docs, "source"),
            source_key.alias("source"),
            word_count.alias("size"),
        )
        .groupBy("row_key", "source", "size")
        .agg(count("*").alias("n_rows"))
        .withColumn("words", col("size") * col("n_rows"))
    )
    sources = sampling_units.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = _compute_target_sizes(
        _with_weights(sources, weights), budget_share, max_epochs
    )

    sampling_rate = F.round(col("target") / col("source_size") * _FIXED_POINT_ONE).cast(
        "long"
    )
    expected_copies = when(col("size") > 0, sampling_rate).otherwise(0)
    cumulative = with_grouped_running_sum(
        sampling_units.join(targets, "source").withColumn("expected", expected_copies),
        group="source",
        order=["words", xxhash64(lit(seed), "row_key"), "row_key"],
        name="expected_so_far",
        measure=col("expected"),
    )
    interval_end = col("expected_so_far") + pmod(
        xxhash64(lit(seed), "source"), lit(_FIXED_POINT_ONE)
    )
    copies = _integer_part(interval_end) - _integer_part(interval_end - col("expected"))
    return cumulative.withColumn("row_no", explode(sequence(lit(1), "n_rows"))).select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
        col("source.name").alias("source"),
        "row_key",
    )


def mix_sources(documents: DataFrame, weights: Weights, **options: float) -> DataFrame:
    """Repeat each input row as many times as ``plan_mix`` samples it. Copies keep ``doc_id``."""
    plan = plan_mix(documents, weights, **options)
    copy_counts = plan.where("copies > 0").select("row_key", "copies").distinct()
    copy_counts = broadcast_if_small(materialize(copy_counts))
    input_columns = [documents[i] for i in range(len(documents.columns))]
    return (
        documents.join(
            copy_counts, row_key(documents, "source") == copy_counts["row_key"]
        )
        .select(*input_columns, explode(sequence(lit(1), copy_counts["copies"])))
        .select(*input_columns)
    )


def _integer_part(fixed_point: Column) -> Column:
    return shiftright(fixed_point, _FRACTION_BITS)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``weight`` column to ``sources``."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or any(value < 0 or value != int(value) for value in values):
        raise ValueError("weights must be whole numbers that are not negative")
    weight_array = lit([int(value) for value in values])
    if isinstance(weights, Mapping):
        keys = array(*(struct(lit(name is None), lit(name)) for name in weights))
        keys = keys.cast("array<struct<is_null: boolean, name: string>>")
        weight = coalesce(map_from_arrays(keys, weight_array)[col("source")], lit(0))
    else:
        sources = compute_running_totals(sources, ["source"], rank=lit(1)).rows
        weight = weight_array[((col("rank") - 1) % len(values)).cast("int")]
    return sources.select("source", "source_size", weight.alias("weight"))


def _compute_target_sizes(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Return ``source, source_size, target``, redistributing all excess in one water-filling step.

    Sources reach their caps in ascending order of size / weight. For each source, assume that
    exactly the preceding sources are capped, and divide the remaining budget by the remaining
    weight. The largest of these ratios is the actual number of words per unit of weight.
    """
    size = col("source_size")
    weight = col("weight")
    cap_order = [try_divide(size, weight).asc_nulls_last(), "source"]
    ranked, totals = compute_running_totals(
        sources, cap_order, sizes=size, weights=weight
    )
    ranked = materialize(ranked)
    remaining_budget = float(budget_share * totals["sizes"]) - float(max_epochs) * (
        col("sizes") - size
    )
    remaining_weight = totals["weights"] - col("weights") + weight
    words_per_weight = (
        ranked.agg(F.max(try_divide(remaining_budget, remaining_weight))).first()[0]
        or 0.0
    )
    target = least(float(max_epochs) * size, words_per_weight * weight)
    return ranked.select("source", "source_size", target.alias("target"))
