"""Weighted source mixing with a low-discrepancy schedule.

Each source's documents are shuffled, concatenated, repeated as needed to reach its target, and split into blocks with
a fixed word count. Slot ``i`` of the mix is assigned to the source whose share of the unit interval contains the
``i``-th van der Corput point; the slot's rank within that source selects the block. Any contiguous range of the mix
therefore approximates the target proportions, and the full mix matches them to the word.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
)

from rxreach.llm.texts import KEY_COLUMNS, keyed_rows, keyed_texts, words
from rxreach.llm.workspace import save
from rxreach.operators.joins import join_null_safe, create_local_table
from rxreach.operators.ordering import (
    SortKey,
    key_array,
    lowest_first,
    with_preceding_key_count,
)
from rxreach.operators.running import with_running_sums

# Per-source targets are computed on the driver and broadcast, so the number of sources is capped.
MAX_SOURCES = 100_000

Weights = Mapping[str | None, float] | Sequence[float]


def allocate_budget(
    budget: Fraction, weights: Sequence[Fraction], limits: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate ``budget`` by weight, capping each allocation at its limit and redistributing the excess."""
    allocations = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = [i for i, weight in enumerate(weights) if weight]
    for i in sorted(nonzero_indices, key=lambda i: limits[i] / weights[i]):
        allocations[i] = min(limits[i], budget * weights[i] / remaining_weight)
        budget -= allocations[i]
        remaining_weight -= weights[i]
    return allocations


def schedule_blocks(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Return a ``slot, source_no, block`` schedule that interleaves ``block_counts[source_no]`` blocks per source.

    The first ``2**bits`` van der Corput points are a permutation of the multiples of ``2**-bits``, so every source
    gets exactly one slot per block. Points beyond the last source are skipped, which leaves gaps in the slot numbers.
    """
    ends = list(accumulate(block_counts))
    total = sum(block_counts)
    bits = max((total - 1).bit_length(), 1)
    bit_reversed = f"bigint(conv(reverse(lpad(bin(id), {bits}, '0')), 2, 10))"
    points = (
        spark.range(2**bits)
        .selectExpr("id AS slot", f"{bit_reversed} AS point")
        .where(col("point") < total)
    )
    by_point = [lowest_first("point")]
    upper_bounds = key_array(points, by_point, [[end - 1] for end in ends])
    slots = save(
        with_preceding_key_count(
            points, by_point, upper_bounds, len(ends), "source_no"
        ).drop("point")
    ).frame
    ranked = with_running_sums(
        slots,
        [lowest_first("source_no"), lowest_first("slot")],
        {"rank": lit(1)},
        rows=total,
    )
    offsets = create_local_table(
        spark, enumerate([0, *ends]), "source_no int, earlier long"
    )
    return ranked.join(broadcast(offsets), "source_no").selectExpr(
        "slot", "source_no", "rank - earlier - 1 AS block"
    )


@dataclass(frozen=True)
class SourceMix:
    """Result of mixing sources: ``sizes`` has one row per input row, and ``pieces`` maps word ranges to slots.

    ``sizes`` has columns ``row_id, doc_id, variant, source, size, source_size, target``. ``pieces`` has ``slot, offset,
    row_id, doc_id, source, epoch, first_word, n_words``; sort it by ``slot, offset`` to read the mix in order.
    """

    sizes: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return ``sizes`` with a ``taken`` column: the number of words sampled from each row, including repeats."""
        word_counts = self.pieces.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
        return (
            self.sizes.join(word_counts, "row_id", "left")
            .fillna({"taken": 0})
            .drop("row_id")
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs``, untruncated and with all columns, once per occurrence in the mix.

        The document that crosses a source's target is included if at least half of it is sampled.
        """
        repeats = expr("int(round(sum(taken) / sum(size))) AS times")
        counts = save(
            self.taken()
            .where("size > 0")
            .groupBy(*KEY_COLUMNS, "source")
            .agg(repeats)
            .where("times > 0")
        )
        rows = keyed_rows(docs).withColumn("source", col("row.source").cast("string"))
        return join_null_safe(
            rows, counts.frame, [*KEY_COLUMNS, "source"], "inner"
        ).select(inline(array_repeat("row", "times")))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 1024,
    seed: int = 0,
) -> SourceMix:
    """Allocate ``budget`` times the corpus word count across sources, capping each at ``max_epochs`` times its size.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a sequence assigned cyclically to
    the sources in code point order. Null is treated as a separate source and sorts last. Null and empty texts have
    size 0 and are never sampled; duplicate rows are counted separately. The mix is deterministic for the same rows and
    ``seed``, regardless of partitioning. Only sizes are shuffled, and large sources are distributed across many tasks.
    """
    spark = docs.sparkSession
    doc_sizes = save(
        keyed_texts(docs, col("source").cast("string")).select(
            monotonically_increasing_id().alias("row_id"),
            *KEY_COLUMNS,
            "source",
            F.size(words(col("text"))).cast("long").alias("size"),
        )
    )
    size_by_source = dict(
        doc_sizes.frame.groupBy("source").sum("size").take(MAX_SOURCES + 1)
    )
    if len(size_by_source) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; group them before mixing"
        )
    names = sorted(size_by_source, key=lambda name: (name is None, name))
    sizes = [size_by_source[name] for name in names]
    weight_iter = (
        (weights.get(name, 0) for name in names)
        if isinstance(weights, Mapping)
        else cycle(weights)
    )
    source_weights = [Fraction(weight) for weight in islice(weight_iter, len(names))]
    if (
        len(source_weights) < len(names)
        or min([*source_weights, budget, max_epochs]) < 0
    ):
        raise ValueError(
            "weights must be given, and neither they nor the budget or epochs may be negative"
        )

    limits = [Fraction(max_epochs) * size for size in sizes]
    targets = allocate_budget(Fraction(budget) * sum(sizes), source_weights, limits)
    quotas = [
        min(round(target), math.floor(limit))
        for target, limit in zip(targets, limits, strict=True)
    ]
    sources = broadcast(
        create_local_table(
            spark,
            zip(
                names,
                range(len(names)),
                sizes,
                map(float, targets),
                quotas,
                accumulate(sizes),
                strict=True,
            ),
            "source string, source_no int, source_size long, target double, quota long, source_end long",
        )
    )

    indexed = join_null_safe(
        doc_sizes.frame.where("size > 0"),
        sources.select("source", "source_no"),
        ["source"],
        "inner",
    )
    sort_keys = [
        lowest_first("source_no"),
        SortKey(f"xxhash64({seed:d}, doc_id)"),
        *map(lowest_first, [*KEY_COLUMNS, "row_id"]),
    ]
    doc_offsets = with_running_sums(
        indexed.drop("source"), sort_keys, {"through": col("size")}, rows=doc_sizes.rows
    )
    blocks = (
        doc_offsets.join(sources, "source_no")
        .withColumn("epoch", explode(expr("sequence(0, quota div source_size)")))
        .withColumn(
            "start", expr("(epoch + 1) * source_size - source_end + through - size")
        )
        .withColumn("stop", expr("least(start + size, quota)"))
        .where("start < stop")
        .withColumn(
            "block",
            explode(
                expr(f"sequence(start div {block_words}, (stop - 1) div {block_words})")
            ),
        )
        .withColumn("low", expr(f"greatest(start, block * {block_words})"))
    )
    slots = schedule_blocks(spark, [-(-quota // block_words) for quota in quotas])
    pieces = blocks.join(slots, ["source_no", "block"]).selectExpr(
        "slot",
        f"low - block * {block_words} AS offset",
        "row_id",
        "doc_id",
        "source",
        "epoch",
        "low - start AS first_word",
        f"least(stop, (block + 1) * {block_words}) - low AS n_words",
    )
    return SourceMix(
        join_null_safe(
            doc_sizes.frame,
            sources.select("source", "source_size", "target"),
            ["source"],
            "inner",
        ),
        pieces,
    )
