"""Mix sources according to target weights, using built-in Spark operations.

Each source is read in a deterministic random order, repeated over epochs, and truncated at its word budget.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_extract_all,
    shiftright,
    size,
    try_divide,
    when,
    xxhash64,
)

from oddhours.llm.columns import (
    WORD_PATTERN,
    get_shuffle_partitions,
    unwrap_rows,
    split_words,
    wrap_rows,
)
from oddhours.operators.joins import join_null_safe
from oddhours.operators.ranking import with_global_row_number
from oddhours.sources.scratch import materialize

_SLICES_PER_PARTITION = 8


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    `weigh` takes the distinct values of `source` and returns each with a `weight`; a source without a
    positive weight is excluded. The total budget is `share` times the size of the corpus, and each source is
    capped at `max_epochs` times its own size.
    """

    weigh: Callable[[DataFrame], DataFrame]
    share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0


def weights_in_turn(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources in code point order, nulls last."""
    weight_index = ((col("position") - 1) % len(cycle)).cast("int")
    return with_global_row_number(sources, [asc_nulls_last("source")]).select(
        "source", lit(list(cycle))[weight_index].alias("weight")
    )


def compute_source_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add a `target` word count to each row of `source` and `source_size`.

    Budget in excess of a source's cap is redistributed to the others by weight, iterating until none exceeds its
    cap. If every source reaches its cap, the mix is smaller than requested.
    """
    sources = materialize(
        join_null_safe(
            source_sizes,
            config.weigh(source_sizes.select("source")),
            ["source"],
            "left",
        ).select(
            "source",
            "source_size",
            greatest(col("weight").cast("double"), lit(0.0)).alias("weight"),
            (col("source_size") * float(config.max_epochs)).alias("most"),
        )
    )
    scale = 0.0
    while True:
        is_capped = col("weight") * scale >= col("most")
        remaining = F.sum("source_size") * float(config.share) - F.sum(
            when(is_capped, col("most")).otherwise(0)
        )
        next_scale = sources.select(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.select(
                "source",
                "source_size",
                least(col("weight") * scale, "most").alias("target"),
            )
        scale = next_scale


def word_count(text: Column) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return size(split_words(text)).cast("long")


def allocate_budget(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add `source_size`, `target` and `taken` to rows of `doc_id`, `source` and `size`, in any unit.

    `taken` includes repeated epochs and sums to each source's rounded target. A null source is a separate
    source, a null size is treated as 0, and every row counts, including duplicates and rows with a null id.

    Hash keys are uniform, so equal-width key ranges (slices) split even the largest source without skew. Running
    sums are computed within each slice and offset by the totals of the preceding slices.
    """
    slice_bits = (
        get_shuffle_partitions(doc_sizes.sparkSession) * _SLICES_PER_PARTITION
    ).bit_length()
    sort_key = xxhash64(lit(config.seed), "doc_id")
    # Wrapping the source in an array makes the join key null-safe, so the join and the window below share one shuffle.
    rows = wrap_rows(
        doc_sizes,
        group=array("source"),
        slice=shiftright(sort_key, 64 - slice_bits),
        key=sort_key,
        size=coalesce("size", lit(0)).cast("long"),
    )
    slices = materialize(
        rows.groupBy("group", "slice").agg(F.sum("size").alias("slice_size"))
    )
    sizes = slices.groupBy(col("group")[0].alias("source")).agg(
        F.sum("slice_size").alias("source_size")
    )
    targets = compute_source_targets(sizes, config).select(
        array("source").alias("group"), "source_size", "target"
    )
    offset = F.sum("slice_size").over(
        Window.partitionBy("group").orderBy("slice")
    ) - col("slice_size")
    slice_offsets = materialize(
        slices.select("group", "slice", offset.alias("offset")).join(targets, "group")
    )

    window = (
        Window.partitionBy("group", "slice")
        .orderBy("key", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = rows.join(slice_offsets, ["group", "slice"]).withColumns(
        {
            "before": col("offset") + F.sum("size").over(window) - col("size"),
            "budget": F.round("target").cast("long"),
        }
    )
    full_epochs = expr("budget div greatest(source_size, 1) * size")
    partial_epoch = expr(
        "least(greatest(budget % greatest(source_size, 1) - before, 0), size)"
    )
    return unwrap_rows(
        with_offsets,
        source_size=col("source_size"),
        target=col("target"),
        taken=full_epochs + partial_epoch,
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, with one row per sampled copy of a document, numbered by `epoch` from 0.

    The document that crosses a source's budget is truncated after the last word that fits and flagged with
    `was_cut`. Documents without words are never sampled.
    """
    doc_sizes = wrap_rows(
        docs, doc_id=col("doc_id"), source=col("source"), size=word_count(col("text"))
    )
    epochs = expr("CASE WHEN taken > 0 THEN sequence(0, int((taken - 1) div size)) END")
    copies = allocate_budget(doc_sizes, config).withColumn("epoch", explode(epochs))
    remaining = expr("taken - epoch * size")
    text = col("row.text")
    prefix_words = F.slice(
        regexp_extract_all(text, lit(rf"\G\s*{WORD_PATTERN}"), 0),
        1,
        remaining.cast("int"),
    )
    is_truncated = remaining < col("size")
    row = col("row").withField(
        "text", when(is_truncated, concat_ws("", prefix_words)).otherwise(text)
    )
    return unwrap_rows(
        copies.withColumn("row", row), epoch=col("epoch"), was_cut=is_truncated
    )
