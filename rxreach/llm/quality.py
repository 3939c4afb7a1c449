"""Perplexity-based quality filtering with a language model trained on trusted text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, ceil, col, expr, log10, xxhash64

from rxreach.llm.kneser_ney import NgramModel, compute_perplexities
from rxreach.llm.workspace import BROADCAST_BYTES, save
from rxreach.operators.joins import join_lookup

# Log-scale bins per factor of ten for computing quantiles. Binning bounds the size of each language's histogram.
STEPS_PER_DECADE = 10_000


def _prefilter_by_ids(docs: DataFrame, ids: DataFrame, max_bytes: int) -> DataFrame:
    """Filter ``docs`` to ``ids`` using a broadcast hash bitmap of ``max_bytes`` bytes. May return false positives."""
    # Equal ids must hash to the same value regardless of their data types.
    id_hash = (
        "xxhash64(coalesce(string(try_cast(string(doc_id) AS double)), string(doc_id)))"
    )
    slot = expr(f"pmod({id_hash} >> 6, {max(max_bytes // 16, 1)})")
    bit = expr(f"shiftleft(1L, int({id_hash} & 63))")
    bitmap = ids.groupBy(slot.alias("slot")).agg(bit_or(bit).alias("bits"))
    return docs.join(
        broadcast(bitmap),
        (slot == bitmap.slot) & (bit.bitwiseAND(bitmap.bits) != 0),
        "left_semi",
    )


def select_trusted_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the documents whose id is labelled as good quality and non-toxic.

    A null ``quality`` counts as not good, and a null ``toxic`` as non-toxic. If an id has multiple labels, all must
    pass. For trial runs, set ``max_documents`` to take a deterministic sample of that many ids.

    The ids are broadcast if they fit in ``broadcast_bytes``. Otherwise, a bitmap prefilter drops most non-matching
    documents before the shuffle.
    """
    is_trusted = expr("bool_and(quality <=> 1 AND NOT toxic <=> 1) AS good")
    trusted_ids = (
        labels.groupBy("doc_id").agg(is_trusted).where("good").select("doc_id")
    )
    if max_documents is not None:
        matched_ids = trusted_ids.join(docs.select("doc_id"), "doc_id", "left_semi")
        trusted_ids = matched_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_documents
        )
    ids = save(trusted_ids)
    if ids.size_in_bytes <= broadcast_bytes:
        return docs.join(broadcast(ids.frame), "doc_id", "left_semi")
    return _prefilter_by_ids(docs, ids.frame, broadcast_bytes).join(
        ids.frame.hint("merge"), "doc_id", "left_semi"
    )


def classify_quality(
    docs: DataFrame, model: NgramModel, quantile: float = 0.9
) -> DataFrame:
    """Classify each row by perplexity, returning ``doc_id, lang, n_tokens, perplexity, threshold, keep``.

    ``threshold`` is the per-language perplexity ``quantile``, rounded up by at most 0.03%; null is treated as a
    separate language. A row is kept if it has at least one word and does not exceed the threshold, so ties and
    duplicates get the same result. Null and empty texts are scored on the end-of-text token only. Texts in the model's
    training set have a far lower perplexity than unseen texts of the same quality.
    """
    if not 0 < quantile <= 1:
        raise ValueError("quantile must be above 0 and at most 1")
    scores = compute_perplexities(docs, model, ["lang"]).withColumn(
        "step", ceil(log10("perplexity") * STEPS_PER_DECADE)
    )
    lang_window = Window.partitionBy("lang")
    cumulative_share = F.sum("count").over(lang_window.orderBy("step")) / F.sum(
        "count"
    ).over(lang_window)
    histogram = (
        scores.groupBy("lang", "step").count().withColumn("share", cumulative_share)
    )
    thresholds = (
        histogram.where(col("share") >= quantile)
        .groupBy("lang")
        .agg(F.min("step").alias("last_step"))
    )
    return join_lookup(scores, thresholds, ["lang"]).selectExpr(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        f"pow(10, last_step / {STEPS_PER_DECADE}) AS threshold",
        "n_tokens > 1 AND step <= last_step AS keep",
    )
