"""An interpolated, modified Kneser-Ney word n-gram model (Chen and Goodman, 1998) with counts stored in Spark.

The log probability of a word is the unknown-word log probability, plus the log backoff weight of each observed context,
plus a correction for each observed n-gram. Assigning each backoff weight to the last token of its context makes a
token's weight depend only on the n-grams ending at that token, so scoring a text reduces to one join and a sum.

Common words are encoded by frequency rank and all others by hash, so an n-gram takes a few bytes in a packed block.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, posexplode, struct

from rxreach.llm.arrays import (
    to_list_array,
    hash_words,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
    slice_batches,
)
from rxreach.llm.packed import (
    BLOCK_SCHEMA,
    MIN_CELL_ROWS,
    Rows,
    add_up,
    cell_count,
    concat_rows,
    partition_rows,
    rebatch_rows,
    hash_keys,
    pack,
    map_cells,
    spread,
    sum_by_key,
    unpack_batches,
)
from rxreach.llm.texts import keyed_bytes
from rxreach.llm.workspace import BROADCAST_BYTES, collect_frequent_entries, save
from rxreach.operators.joins import create_local_table, union_tables
from rxreach.scratch import Staged

# Word hashes are negative, so they never collide with these boundary markers or with a rank.
BEGIN, END = 0, 1

FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

# Scoring uses one shard per SHARD_ROWS tokens and n-grams, capped at LANES because each shard rescans the texts.
SHARD_ROWS, LANES = 2**24, 2**3
TOKENS_PER_COPY = 2**22
SLICE_BYTES = 2**19

_TEXT_KEY = ["number", "variant"]


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters: per-order ``discounts``, ``total`` adjusted unigram count, ``unknown`` word probability."""

    discounts: list[list[float]]
    total: float
    unknown: float


@dataclass(frozen=True)
class NgramModel:
    """A trained Kneser-Ney model.

    ``levels`` holds the adjusted counts for each order as blocks sorted by context, ``ngrams`` entries in total.
    ``vocabulary`` indexes the two boundary markers and the common word hashes by rank. ``opening`` is the log10
    backoff weight of the start-of-text padding.
    """

    order: int
    vocabulary: Broadcast
    levels: list[Staged]
    ngrams: int
    smoothing: Smoothing
    opening: float


def _tokenize(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of the padded texts and the text offsets, including the final end offset."""
    hashes, counts = hash_words([text.lower() for text in texts.to_pylist()])
    offsets = lengths_to_offsets(counts + order)
    tokens = np.full(offsets[-1], BEGIN, np.int64)
    tokens[concat_ranges(offsets[:-1] + order - 1, counts)] = hashes.view(np.int64) | -(
        2**63
    )
    tokens[offsets[1:] - 1] = END
    return tokens, offsets


def _encode_tokens(tokens: np.ndarray, vocabulary: pd.Index) -> np.ndarray:
    """Encode each token as its vocabulary rank, falling back to its hash."""
    ranks = vocabulary.get_indexer(tokens.ravel()).reshape(tokens.shape)
    return np.where(ranks < 0, tokens, ranks)


def _extract_ngrams(
    tokens: np.ndarray, end_indices: np.ndarray, order: int
) -> np.ndarray:
    return np.stack([tokens.take(end_indices - lag) for lag in reversed(range(order))])


def _encode_ngrams(tokens: np.ndarray, vocabulary: pd.Index, order: int) -> np.ndarray:
    """Return the encoded n-gram ending at each non-padding token, as an array of shape ``(order, num_ngrams)``."""
    return _extract_ngrams(
        _encode_tokens(tokens, vocabulary), np.flatnonzero(tokens != BEGIN), order
    )


def discounts(count_freqs: Sequence[int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts of 1, 2, 3 and 4."""
    if not all(count_freqs):
        return FALLBACK_DISCOUNTS
    scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    estimates = [
        count - (count + 1) * scale * count_freqs[count] / count_freqs[count - 1]
        for count in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _build_vocabulary(texts: Staged, budget: int) -> tuple[Broadcast, int]:
    """Return a broadcast index of the boundary markers and most frequent word hashes, and the total token count."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 2**22):
            codes, hashes = pd.factorize(_tokenize(batch["text"], 1)[0])
            yield pa.record_batch({"word": hashes, "count": np.bincount(codes)})

    partial_counts = texts.frame.mapInArrow(count_tokens, "word long, count long")
    word_counts = save(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        count=F.sum("count"),
    )
    common_hashes = collect_frequent_entries(
        word_counts.frame.where("word < 0"), lit(16), budget
    )["word"].to_numpy()
    word_counts.drop()
    return (
        partial_counts.sparkSession.sparkContext.broadcast(
            pd.Index(np.append([BEGIN, END], common_hashes))
        ),
        word_counts.totals["count"],
    )


def _count(
    source: Staged,
    ngram_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    cells: int,
) -> Staged:
    """Count the n-grams that ``ngram_fn`` extracts from ``source``, returning packed blocks with summary totals."""
    stat_names = ["ngrams", "adjusted", *[f"having_{count}" for count in (1, 2, 3, 4)]]

    def partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences = (
            Rows(grams, np.ones((1, grams.shape[1]))) for grams in ngram_fn(batches)
        )
        return partition_rows(
            map(add_up, rebatch_rows(occurrences)), partial(spread, cells=cells)
        )

    def merge_counts(blocks: Iterator[Rows]) -> Iterator[pa.RecordBatch]:
        counts = sum_by_key(blocks)
        stats = [
            len(counts),
            counts.values.sum(),
            *[(counts.values == count).sum() for count in (1, 2, 3, 4)],
        ]
        yield pa.record_batch(
            [[pack(counts)], *[[int(value)] for value in stats]], ["block", *stat_names]
        )

    schema = ", ".join(["block binary", *[f"{name} long" for name in stat_names]])
    ngram_counts = map_cells(
        source.frame.mapInArrow(partition_counts, BLOCK_SCHEMA), merge_counts, schema
    )
    return save(ngram_counts, **{name: F.sum(name) for name in stat_names})


def _level_discounts(level: Staged) -> list[float]:
    return discounts([level.totals[f"having_{count}"] for count in (1, 2, 3, 4)])


def _discount_amounts(counts: Rows, taken: list[float]) -> np.ndarray:
    return np.take(taken, np.minimum(counts.values[0], 3).astype(np.int64) - 1)


def _compute_context_stats(
    counts: Rows, taken: list[float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each context's start index, total count and backoff weight. ``counts`` must be sorted by context."""
    starts = find_run_starts(*counts.keys[:-1])
    totals = np.add.reduceat(counts.values[0], starts)
    return (
        starts,
        totals,
        np.add.reduceat(_discount_amounts(counts, taken), starts) / totals,
    )


def _sort_by_context(ngram_counts: Staged, cells: int) -> Staged:
    """Repartition and sort the counts by context, recording the padding's log backoff as the ``opening`` total."""
    level_discounts = _level_discounts(ngram_counts)

    def partition_by_context(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return partition_rows(
            unpack_batches(batches), lambda grams: spread(grams[:-1], cells)
        )

    def sort_cell(blocks: Iterator[Rows]) -> Iterator[pa.RecordBatch]:
        counts = concat_rows(list(blocks))
        counts = counts.take(np.lexsort(counts.keys[:-1]))
        _, _, padding_backoffs = _compute_context_stats(
            counts.where(counts.keys[-2] == BEGIN), level_discounts
        )
        yield pa.record_batch(
            {"block": [pack(counts)], "opening": [np.log10(padding_backoffs).sum()]}
        )

    partitioned = ngram_counts.frame.mapInArrow(partition_by_context, BLOCK_SCHEMA)
    return save(
        map_cells(partitioned, sort_cell, "block binary, opening double"),
        opening=F.sum("opening"),
    )


def _unknown_probability(unigrams: Staged) -> float:
    """Return the discounted probability mass divided uniformly among the observed words and one unknown word."""
    vocab_size, singletons, doubletons = (
        unigrams.totals[name] for name in ("ngrams", "having_1", "having_2")
    )
    if not vocab_size:
        return 1.0
    discount_mass = np.dot(
        _level_discounts(unigrams),
        [singletons, doubletons, vocab_size - singletons - doubletons],
    )
    return float(discount_mass) / unigrams.totals["adjusted"] / (vocab_size + 1)


def train_ngram_model(
    docs: DataFrame, order: int = 3, broadcast_bytes: int = BROADCAST_BYTES
) -> NgramModel:
    """Train on the distinct texts of ``docs``, lowercasing ASCII letters. With no texts, every probability is 1.

    An n-gram's adjusted count is its raw count at the highest order and its continuation count (the number of distinct
    preceding words) at lower orders. ``broadcast_bytes`` limits the rank-encoded vocabulary and does not affect the
    result.
    """
    source = save(keyed_bytes(docs).select("text").distinct())
    vocabulary, num_tokens = _build_vocabulary(source, broadcast_bytes)
    cells = cell_count(docs.sparkSession, num_tokens)

    def iter_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            yield _encode_ngrams(
                _tokenize(batch["text"], order)[0], vocabulary.value, order
            )

    def iter_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (counts.keys[1:] for counts in unpack_batches(batches))

    # Aggregate before partitioning by context to limit skew: a hot context sends each next word to its cell only once.
    counts_by_order = [_count(source, iter_ngrams, cells)]
    levels = []
    source.drop()
    for _ in range(1, order):
        levels.insert(0, _sort_by_context(counts_by_order[0], cells))
        counts_by_order[0].drop()
        counts_by_order.insert(0, _count(levels[0], iter_suffixes, cells))

    unigrams = counts_by_order[0]
    discounts_by_order = [_level_discounts(level) for level in counts_by_order]
    smoothing = Smoothing(
        discounts_by_order, unigrams.totals["adjusted"], _unknown_probability(unigrams)
    )
    num_ngrams = sum(level.totals["ngrams"] for level in counts_by_order)
    padding_log_backoff = sum(level.totals["opening"] for level in levels)
    return NgramModel(
        order,
        vocabulary,
        [unigrams, *levels],
        num_ngrams,
        smoothing,
        float(padding_log_backoff),
    )


def _compute_estimates(
    batches: Iterator[pa.RecordBatch],
    smoothing: Smoothing,
    predicate: Callable[[np.ndarray], np.ndarray],
) -> Iterator[Rows]:
    """Yield partial rows that, summed by key, give three values for each n-gram matching ``predicate``.

    The values are its discounted probability, its context's backoff weight and its own backoff weight as a context.
    A missing backoff weight is 0.
    """
    for counts in unpack_batches(batches):
        level_discounts = smoothing.discounts[counts.width - 1]
        selected = np.flatnonzero(predicate(counts.keys))
        grams = counts.take(selected)
        values = np.zeros((3, len(selected)))
        discounted_counts = grams.values[0] - _discount_amounts(grams, level_discounts)
        if counts.width == 1:
            values[0] = discounted_counts / smoothing.total
        else:
            starts, totals, backoffs = _compute_context_stats(counts, level_discounts)
            context_indices = np.searchsorted(starts, selected, side="right") - 1
            values[0], values[1] = (
                discounted_counts / totals[context_indices],
                backoffs[context_indices],
            )
            contexts = Rows(counts.keys[:-1].take(starts, axis=1), backoffs[None])
            contexts = contexts.where(predicate(contexts.keys))
            yield Rows(contexts.keys, np.pad(contexts.values, [(2, 0), (0, 0)]))
        yield Rows(grams.keys, values)


def _is_common(words: np.ndarray, common: int) -> np.ndarray:
    return (words >= 0) & (words < common)


def _collect_common_estimates(model: NgramModel, common: int) -> np.ndarray:
    """Collect the estimates of unigrams with codes below ``common`` into an array indexed by code."""
    smoothing = model.smoothing

    def estimate_common_unigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _compute_estimates(
            batches,
            smoothing,
            lambda grams: _is_common(grams[0], common) & (len(grams) == 1),
        ):
            yield pa.record_batch({"block": [pack(rows)]})

    counts = union_tables(level.frame.select("block") for level in model.levels[:2])
    estimates = np.zeros((3, common))
    for rows in unpack_batches(
        counts.mapInArrow(estimate_common_unigrams, "block binary")
        .toArrow()
        .to_batches()
    ):
        estimates[:, rows.keys[0]] += rows.values
    return estimates


def _assign_lanes(codes: np.ndarray, vocabulary: pd.Index) -> np.ndarray:
    """Assign each word to a lane (hash bucket).

    A shard is a set of lanes. Deriving the lane from the hash lets a shard look up only its own tokens.
    """
    return np.where(
        codes < 0, codes, vocabulary.to_numpy().take(codes, mode="clip")
    ) & (LANES - 1)


def _assign_cells(
    grams: np.ndarray, vocabulary: Broadcast, common: int, cells: int
) -> np.ndarray:
    """Co-locate n-grams with their suffixes by partitioning on the last word, or the last two if it is common."""
    previous_words = np.where(_is_common(grams[-1], common), grams[-2:][0], BEGIN)
    return _assign_lanes(grams[-1], vocabulary.value) + LANES * spread(
        [previous_words, grams[-1]], cells // LANES
    )


def _score_cell(
    blocks: Iterator[Rows], order: int, unknown_prob: float, common: np.ndarray
) -> Iterator[Rows]:
    """Yield partial sums of token weights by text for one cell.

    ``blocks`` must contain the estimates first, followed by the tokens, each keyed by text key and n-gram.
    """
    lookups = dict.fromkeys(
        range(1, order + 1), (pd.Index([], np.uint64), np.zeros((3, 1)))
    )

    def compute_log_weights(grams: np.ndarray) -> np.ndarray:
        prob = weight = unknown_prob
        for length, (index, values) in lookups.items():
            matches = values.take(index.get_indexer(hash_keys(grams[-length:])), axis=1)
            if length == 1:
                common_indices = np.flatnonzero(_is_common(grams[-1], common.shape[1]))
                matches[:, common_indices] = common.take(
                    grams[-1][common_indices], axis=1
                )
            backoff, next_backoff = np.where(matches[1:] > 0, matches[1:], 1)
            backoff_prob = backoff * prob
            prob = matches[0] + backoff_prob
            weight = weight * prob / backoff_prob * next_backoff
        return np.log10(weight)

    for width, group in groupby(blocks, attrgetter("width")):
        if width <= order:
            estimates = sum_by_key(group)
            # An n-gram missing from the index maps to -1, which selects the trailing zero padding.
            lookups[width] = pd.Index(hash_keys(estimates.keys)), np.pad(
                estimates.values, [(0, 0), (0, 1)]
            )
        else:
            for tokens in rebatch_rows(group, MIN_CELL_ROWS):
                yield add_up(
                    Rows(
                        tokens.keys[:-order],
                        compute_log_weights(tokens.keys[-order:])[None],
                    )
                )


def _measure(
    texts: DataFrame, model: NgramModel, partitioner: Callable[[np.ndarray], np.ndarray]
) -> Staged:
    """Stage each batch's ``rows`` (without the text), their ``n_tokens`` and the token count per cell (``loads``)."""
    vocabulary, order = model.vocabulary, model.order

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            tokens, offsets = _tokenize(batch["text"], order)
            tokens_per_cell = np.bincount(
                partitioner(_encode_ngrams(tokens, vocabulary.value, order))
            )
            columns = {
                "rows": batch["rows"],
                "n_tokens": np.diff(offsets) - order + 1,
                "loads": tokens_per_cell,
            }
            yield pa.record_batch(
                {
                    name: to_list_array(values, [len(values)])
                    for name, values in columns.items()
                }
            )

    nested = texts.select(struct(*_TEXT_KEY, "row").alias("rows"), "text")
    schema = f"rows array<{nested.schema['rows'].dataType.simpleString()}>, n_tokens array<long>, loads array<long>"
    return save(nested.mapInArrow(compute_batch_stats, schema))


def _score_shard(
    texts: DataFrame,
    model: NgramModel,
    common: Broadcast,
    partitioner: Callable[[np.ndarray], np.ndarray],
    replica_counts: np.ndarray,
) -> Staged:
    """Sum the token ``weight`` per text key over the cells with nonzero ``replica_counts``.

    This is a salted join: each replica of a cell receives all of its estimates and the tokens of a subset of the texts.
    """
    spark = texts.sparkSession
    vocabulary = model.vocabulary
    order = model.order
    smoothing = model.smoothing
    cells = len(replica_counts)
    lane_mask = replica_counts.reshape(-1, LANES).any(axis=0)

    def build_token_rows(batch: pa.RecordBatch) -> Rows:
        tokens, offsets = _tokenize(batch["text"], order)
        end_indices = np.flatnonzero(
            lane_mask.take(tokens & (LANES - 1)) & (tokens != BEGIN)
        )
        keys = np.repeat(
            [batch[name].to_numpy() for name in _TEXT_KEY],
            np.diff(end_indices.searchsorted(offsets)),
            axis=1,
        )
        grams = _encode_tokens(
            _extract_ngrams(tokens, end_indices, order), vocabulary.value
        )
        return Rows(np.vstack([keys, grams]), np.empty((0, len(end_indices))))

    def assign_salted_cells(tokens: np.ndarray) -> np.ndarray:
        cell = partitioner(tokens[-order:])
        return cell + cells * spread(tokens[:-order], replica_counts[cell])

    def partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return partition_rows(
            map(build_token_rows, slice_batches(batches, "text", SLICE_BYTES)),
            assign_salted_cells,
        )

    def partition_estimates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return partition_rows(
            _compute_estimates(
                batches,
                smoothing,
                lambda grams: lane_mask.take(
                    _assign_lanes(grams[-1], vocabulary.value)
                ),
            ),
            partitioner,
        )

    def score_tokens(blocks: Iterator[Rows]) -> Iterator[pa.RecordBatch]:
        sums = _score_cell(blocks, order, smoothing.unknown, common.value)
        return partition_rows(sums, partial(spread, cells=replica_counts.sum()))

    def sum_weights(blocks: Iterator[Rows]) -> Iterator[pa.RecordBatch]:
        sums = sum_by_key(blocks)
        yield pa.record_batch([*sums.keys, *sums.values], [*_TEXT_KEY, "weight"])

    cell_replicas = [
        (cell, cell + cells * salt)
        for cell, count in enumerate(replica_counts)
        for salt in range(count)
    ]
    estimates = (
        union_tables(level.frame.select("block") for level in model.levels)
        .mapInArrow(partition_estimates, BLOCK_SCHEMA)
        .join(
            broadcast(create_local_table(spark, cell_replicas, "cell long, copy long")),
            "cell",
        )
        .selectExpr("copy AS cell", "width", "block")
    )
    tokens = texts.select(*_TEXT_KEY, "text").mapInArrow(partition_tokens, BLOCK_SCHEMA)
    partial_sums = map_cells(estimates.unionByName(tokens), score_tokens, BLOCK_SCHEMA)
    return save(
        map_cells(partial_sums, sum_weights, "number long, variant long, weight double")
    )


def compute_perplexities(
    docs: DataFrame,
    model: NgramModel,
    passthrough_cols: Sequence[str] = (),
    shards: int | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols``, ``n_tokens`` (words plus an end token) and ``perplexity`` for each row.

    Estimates for the most frequent words are broadcast. The rest are shuffle-joined with the tokens in ``shards``
    passes, each over a subset of the cells, so only one shard's shuffle data is on disk at a time. By default the
    shard count grows with the input size. Neither ``shards`` nor ``broadcast_bytes`` affects the result. ``docs`` is
    scanned once up front and once per shard.
    """
    spark = docs.sparkSession
    num_common = min(len(model.vocabulary.value), broadcast_bytes // 24)
    broadcast_estimates = spark.sparkContext.broadcast(
        _collect_common_estimates(model, num_common)
    )
    cells = LANES * math.ceil(cell_count(spark, model.ngrams) / LANES)
    partitioner = partial(
        _assign_cells, vocabulary=model.vocabulary, common=num_common, cells=cells
    )

    texts = keyed_bytes(
        docs, struct("doc_id", *passthrough_cols).alias("row")
    ).selectExpr(
        "coalesce(try_cast(string(row.doc_id) AS long), xxhash64(row.doc_id)) AS number",
        "xxhash64(text) AS variant",
        "row",
        "text",
    )
    batch_stats = _measure(texts, model, partitioner)
    rows = batch_stats.frame.selectExpr("inline(arrays_zip(rows, n_tokens))").select(
        "rows.*", "n_tokens"
    )
    # The text key is shuffled with every token, so the text hash is costly. Keep it only if distinct texts share an id.
    if (
        rows.groupBy("number")
        .agg(expr("min(variant) < max(variant) AS shared"))
        .where("shared")
        .isEmpty()
    ):
        texts, rows = (
            df.withColumn("variant", lit(0).cast("long")) for df in (texts, rows)
        )

    tokens_per_cell = np.zeros(cells, np.int64)
    for cell, num_tokens in (
        batch_stats.frame.select(posexplode("loads"))
        .groupBy("pos")
        .sum("col")
        .collect()
    ):
        tokens_per_cell[cell] = num_tokens
    replica_counts = np.ceil(tokens_per_cell / TOKENS_PER_COPY).astype(np.int64)
    shards = shards or min(
        1 + int(tokens_per_cell.sum() + model.ngrams) // SHARD_ROWS, LANES
    )
    cell_to_shard = np.arange(cells) % LANES % shards
    shard_sums = [
        _score_shard(
            texts,
            model,
            broadcast_estimates,
            partitioner,
            replica_counts * (cell_to_shard == shard),
        )
        for shard in range(shards)
    ]

    partials = union_tables(
        [
            rows.select(*_TEXT_KEY, lit(1).alias("repeats")),
            *[table.frame for table in shard_sums],
        ]
    )
    weights = partials.groupBy(*_TEXT_KEY).agg(
        (F.sum("weight") / F.sum("repeats") + model.opening).alias("weight")
    )
    perplexity_expr = "pow(10, -weight / n_tokens) AS perplexity"
    scores = save(
        rows.join(weights, _TEXT_KEY).selectExpr("row.*", "n_tokens", perplexity_expr)
    )
    for table in [batch_stats, *shard_sums]:
        table.drop()
    return scores.frame
