"""Language identification with one interpolated Kneser-Ney character model per language.

Texts are lower-cased and every run of non-letters is collapsed to one space. A text is assigned
the language whose model gives the lowest cross-entropy (bits per character), and is rejected if
that exceeds a threshold calibrated on real texts of the language.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    left,
    lit,
    log2,
    median,
    percentile,
    right,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from tillsight.errors import InvalidModelError
from tillsight.functions.draws import uniform_hash
from tillsight.llm import arrays
from tillsight.sources.scratch import materialize

UNDETERMINED = "und"
ORDER = 4
SAMPLE_CHARS = 12_000_000
MAX_LANGUAGES = 1000
FALSE_REJECTION_RATE = 0.002

# A rejection threshold is at least this multiple of the median, even with few calibration texts.
_MIN_THRESHOLD_FACTOR = 1.5
# The mean over n characters has sampling noise, so allow a margin of _CHANCE_BITS / sqrt(n).
_CHANCE_BITS = 6.0
# Bits are summed as fixed-point integers, so a result does not depend on other rows in the batch.
_FIXED_POINT_SCALE = 1 << 16
_NGRAMS_PER_BATCH = 1 << 21
_SPACE_CODE_POINT = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SortedTable = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class LanguageModels:
    """Per-language parameters of ``P(c | context) = weight + backoff * P(c | shorter context)``.

    ``weights`` (by n-gram) and ``backoffs`` (by context) are sorted arrays of 64-bit hashes with
    their values. ``limits`` are the rejection thresholds in bits per character.
    """

    order: int
    alphabet: int
    languages: list[str]
    weights: list[SortedTable]
    backoffs: list[SortedTable]
    limits: np.ndarray

    def identify(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct of ``lang``, ``score``, ``bits``, ``length`` and ``rejected``.

        ``bits`` is per character. ``score`` is the language's probability among the trained
        languages; ties are broken alphabetically. A text that is null or has no letters is ``und``
        with score 0, and is rejected. Models without languages label every text ``und`` but reject
        only null or letterless ones. Long texts are not truncated.
        """
        broadcast_fields = spark.sparkContext.broadcast(vars(self))

        @arrow_udf(
            "lang string, score double, bits double, length long, rejected boolean"
        )
        def predict(texts: pa.Array) -> pa.Array:
            models = LanguageModels(**broadcast_fields.value)
            batches = arrays.slice_text_batches([pa.record_batch({"text": texts})])
            return pa.concat_arrays(
                [_predict_languages(models, batch["text"]) for batch in batches]
            )

        return predict(text)


def fit(
    labelled: DataFrame,
    order: int = ORDER,
    sample_chars: int = SAMPLE_CHARS,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageModels:
    """Train one model per language from ``text`` and ``lang``; other columns are ignored.

    The models are estimated on a sample of whole, distinct texts with at most ``sample_chars``
    characters, split equally across languages (each keeps at least one text). This bounds the size
    of the models, which are broadcast to every executor. All held-out rows then calibrate the
    thresholds, so that at most ``false_rejection_rate`` of such texts are rejected. Rows with no
    label or no letters are ignored, and a language without calibration rows has no threshold.
    """
    docs = (
        labelled.select("lang", "text", floor(-4 * log2(1 - uniform_hash(["text"]))))
        .toDF("lang", "text", "tier")
        .where(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    )
    docs = docs.join(broadcast(_compute_sampling_cutoffs(docs, sample_chars)), "lang")
    is_sampled = col("tier") >= col("lowest_tier")
    sample = docs.where(is_sampled).select("lang", "text").distinct()
    models = _build_language_models(
        _kneser_ney(_count_ngrams(sample, order), order).toArrow(), order
    )
    return replace(
        models,
        limits=_compute_rejection_thresholds(
            models, docs.where(~is_sampled), false_rejection_rate
        ),
    )


def filter_identified(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return the rows, unchanged, whose ``text`` is not rejected by the models."""
    return docs.where(~models.identify(docs.sparkSession, "text")["rejected"])


def _compute_sampling_cutoffs(docs: DataFrame, sample_chars: int) -> DataFrame:
    """Return the lowest tier to sample for each language, given its share of ``sample_chars``.

    Tiers are assigned by hash, and each holds about a sixth fewer texts than the one below. Tier 0
    is held out for calibration, but a language's highest tier is always sampled.
    """
    tier_sizes = materialize(
        docs.select("lang", "tier", xxhash64("text"), F.length("text").alias("chars"))
        .distinct()
        .groupBy("lang", "tier")
        .agg(F.sum("chars").alias("chars"))
    )
    n_languages = tier_sizes.select("lang").distinct().count()
    if n_languages > MAX_LANGUAGES:
        raise InvalidModelError(f"{n_languages} labels are too many to be languages.")
    cumulative_chars = F.sum("chars").over(
        Window.partitionBy("lang").orderBy(desc("tier"))
    )
    fits_budget = (cumulative_chars * n_languages <= sample_chars) & (col("tier") > 0)
    return (
        tier_sizes.withColumn(
            "is_sampled", fits_budget | (cumulative_chars == col("chars"))
        )
        .where("is_sampled")
        .groupBy("lang")
        .agg(F.min("tier").alias("lowest_tier"))
    )


def _count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            for lang in batch["lang"].unique():
                code_points, _ = _to_code_points(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                )
                for _, ngrams, inverse in _iter_distinct_ngrams(code_points, order):
                    counts = {
                        "gram": ngrams.view(f"<U{order}").ravel(),
                        "n": np.bincount(inverse),
                    }
                    yield pa.record_batch(
                        {"lang": pa.repeat(lang, len(ngrams)), **counts}
                    )

    return (
        sample.mapInArrow(count_partition, "lang string, gram string, n long")
        .where(~col("gram").endswith("  "))
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )


def _kneser_ney(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Compute the discounted ``weight`` of every ``gram`` and the ``backoff`` of its ``context``.

    Lower orders use continuation counts (the number of distinct preceding characters). Each
    order's discount is ``n1 / (n1 + 2 * n2)``, where ``n1`` and ``n2`` are the numbers of n-grams
    seen once and twice, each plus one.
    """
    size = col("size")
    counts = materialize(
        ngram_counts.withColumn("size", explode(sequence(lit(1), lit(order))))
        .select(
            "lang",
            "size",
            right("gram", size + 1).alias("extended"),
            when(size == order, col("n")).otherwise(1).alias("n"),
        )
        .distinct()
        .groupBy("lang", "size", right("extended", size).alias("gram"))
        .agg(F.sum("n").alias("n"))
    )
    n1, n2 = (count_if(col("n") == frequency) + 1 for frequency in (1, 2))
    discounts = counts.groupBy("lang", "size").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    context = left("gram", size - 1)
    context_window = Window.partitionBy("lang", context)
    total = F.sum("n").over(context_window)
    return counts.join(broadcast(discounts), ["lang", "size"]).select(
        "lang",
        "gram",
        context.alias("context"),
        ((col("n") - col("discount")) / total).cast("float").alias("weight"),
        (col("discount") * count("*").over(context_window) / total)
        .cast("float")
        .alias("backoff"),
    )


def _build_language_models(params: pa.Table, order: int) -> LanguageModels:
    def build_lookup(lang: str, key_col: str, value_col: str) -> SortedTable:
        lang_params = params.filter(pc.equal(params["lang"], lang))
        code_points = (
            lang_params[key_col]
            .to_numpy()
            .astype(f"<U{order}")
            .view("<u4")
            .reshape(-1, order)
        )
        hashes, first_indices = np.unique(_hash_ngrams(code_points), return_index=True)
        return hashes, lang_params[value_col].to_numpy()[first_indices]

    languages = sorted(params["lang"].unique().to_pylist())
    characters = params.filter(pc.equal(params["context"], ""))["gram"].unique()
    return LanguageModels(
        order=order,
        alphabet=len(characters) + 1,
        languages=languages,
        weights=[build_lookup(lang, "gram", "weight") for lang in languages],
        backoffs=[build_lookup(lang, "context", "backoff") for lang in languages],
        limits=np.full(len(languages), np.inf),
    )


def _compute_rejection_thresholds(
    models: LanguageModels, held_out: DataFrame, false_rejection_rate: float
) -> np.ndarray:
    """Return a high quantile of each language's cross-entropy on its own held-out texts."""
    prediction = models.identify(held_out.sparkSession, "text")
    adjusted_bits = col("verdict.bits") - _CHANCE_BITS / sqrt("verdict.length")
    # Rounding limits the exact percentile's state to a few thousand distinct values.
    bits_if_correct = when(
        col("verdict.lang") == col("lang"), F.round(adjusted_bits, 2)
    )
    threshold = greatest(
        percentile(bits_if_correct, 1 - false_rejection_rate),
        _MIN_THRESHOLD_FACTOR * median(bits_if_correct),
    )
    rows = (
        held_out.select("lang", prediction.alias("verdict"))
        .groupBy("lang")
        .agg(threshold)
        .collect()
    )
    thresholds = {lang: value for lang, value in rows if value is not None}
    return np.array([thresholds.get(lang, np.inf) for lang in models.languages])


def _predict_languages(models: LanguageModels, texts: pa.Array) -> pa.StructArray:
    has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL").fill_null(False))
    is_scorable = has_letter & bool(models.languages)
    best_index = np.full(len(texts), -1)
    score, bits, length = np.zeros((3, len(texts)))
    rejected = ~has_letter
    if is_scorable.any():
        total_bits, length[is_scorable] = _total_bits(models, texts.filter(is_scorable))
        min_bits = total_bits.min(axis=0)
        best_index[is_scorable] = total_bits.argmin(axis=0)
        score[is_scorable] = 1 / np.exp2(min_bits - total_bits).sum(axis=0)
        bits[is_scorable] = min_bits / length[is_scorable]
        thresholds = models.limits[best_index[is_scorable]] + _CHANCE_BITS / np.sqrt(
            length[is_scorable]
        )
        rejected[is_scorable] = bits[is_scorable] > thresholds
    fields = {
        "lang": np.array([*models.languages, UNDETERMINED], object)[best_index],
        "score": score,
        "bits": pa.array(bits, mask=~is_scorable),
        "length": pa.array(length.astype(np.int64), mask=~is_scorable),
        "rejected": rejected,
    }
    return pa.record_batch(fields).to_struct_array()


def _total_bits(
    models: LanguageModels, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return total bits by language (row) and text (column), and the characters scored per text."""
    code_points, offsets = _to_code_points(texts, models.order)
    spans = np.stack([offsets[:-1], offsets[1:] - (models.order - 1)])
    totals = np.zeros((len(models.languages), len(texts)), np.int64)
    for batch_start, ngrams, inverse in _iter_distinct_ngrams(
        code_points, models.order
    ):
        costs = np.rint(
            -_FIXED_POINT_SCALE * np.log2(_ngram_probabilities(models, ngrams))
        ).astype(np.int64)
        starts, ends = np.clip(spans - batch_start, 0, len(inverse))
        for total, cost in zip(totals, costs):
            prefix_sums = arrays.lengths_to_offsets(cost.take(inverse))
            total += prefix_sums[ends] - prefix_sums[starts]
    return totals / _FIXED_POINT_SCALE, np.maximum(spans[1] - spans[0], 1)


def _ngram_probabilities(models: LanguageModels, ngrams: np.ndarray) -> np.ndarray:
    """Return ``P(last character | context)`` by language (row) and n-gram (column)."""
    if not ngrams.shape[1]:
        return np.full((len(models.languages), len(ngrams)), 1 / models.alphabet)
    hashes, inverse = np.unique(_hash_ngrams(ngrams), return_inverse=True)
    distinct_ngrams = ngrams[_representative_indices(inverse)]
    context_hashes, context_inverse = np.unique(
        _hash_ngrams(distinct_ngrams[:, :-1]), return_inverse=True
    )
    probabilities = _ngram_probabilities(models, distinct_ngrams[:, 1:])
    for row, weights, backoffs in zip(probabilities, models.weights, models.backoffs):
        row *= _look_up(backoffs, context_hashes, 1)[context_inverse]
        row += _look_up(weights, hashes, 0)
    return probabilities.take(inverse, axis=1)


def _look_up(table: SortedTable, keys: np.ndarray, default: float) -> np.ndarray:
    hashes, values = table
    indices = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
    return np.where(hashes[indices] == keys, values[indices], default)


def _to_code_points(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised code points and the offsets of each text.

    Each text is padded with leading spaces as initial context and a trailing space as terminator.
    """
    padded = [f"{' ' * (order - 1)}{text} " for text in texts.to_pylist()]
    raw_code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    translation_table = np.full(raw_code_points.max() + 1, _SPACE_CODE_POINT, "<u4")
    for code_point in pc.unique(raw_code_points).to_pylist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            translation_table[code_point] = ord(chr(code_point).lower()[0])
    code_points = translation_table.take(raw_code_points)
    offsets = arrays.lengths_to_offsets(np.array([len(text) for text in padded]))
    is_space = code_points == _SPACE_CODE_POINT
    is_extra_space = is_space & np.roll(is_space, 1)
    is_extra_space[offsets[:-1, None] + np.arange(order - 1)] = False
    return code_points[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _iter_distinct_ngrams(
    code_points: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each batch's start offset, distinct n-grams and inverse indices into those n-grams."""
    windows = np.lib.stride_tricks.sliding_window_view(code_points, order)
    batch_start = 0
    for ngrams in np.array_split(windows, max(len(windows) // _NGRAMS_PER_BATCH, 1)):
        inverse = (
            pc.dictionary_encode(_hash_ngrams(ngrams))
            .indices.to_numpy()
            .astype(np.intp)
        )
        yield batch_start, ngrams[_representative_indices(inverse)], inverse
        batch_start += len(ngrams)


def _representative_indices(inverse: np.ndarray) -> np.ndarray:
    indices = np.empty(inverse.max() + 1, np.intp)
    indices[inverse] = np.arange(len(inverse))
    return indices


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points; trailing zero padding does not affect the hash."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T[::-1]:
        hashes += column
        hashes *= _HASH_MULTIPLIER
    return hashes
