"""Language identification using one interpolated Kneser-Ney character model per language.

Spark counts the character n-grams of all labelled texts. The counts are converted to sorted hash arrays and shipped
to the tasks, which assign each text the language with the lowest cross-entropy per character. Texts are lower-cased
and each run of non-letters is collapsed to one space, so that digits, markup and punctuation carry no weight.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    floor,
    lit,
    log2,
    pmod,
    shiftrightunsigned,
    sort_array,
    when,
    xxhash64,
)

from quotemill.llm.batches import (
    as_strings,
    limit_arrow_batch_size,
    lengths_to_offsets,
    releasing_memory,
    slice_by_size,
    with_arrow_columns,
)
from quotemill.operators.groups import (
    broadcast_if_small,
    materialize_compactly,
    union_all,
)

UNDETERMINED = "und"

_SPACE_SYMBOL = 1
# Multiplying by an odd number permutes the 64-bit integers, so n-gram hashes never collide.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# To calibrate the rejection threshold, each labelled text is scored by models trained on the other folds.
_CALIBRATION_FOLDS = 10
# Sentinel for the final models, which are trained on all folds.
_NO_FOLD = -1
# Folds are scored in the same pass as long as their models' combined n-gram count stays within this limit.
_NGRAMS_PER_PASS = 4_000_000
# A language with fewer calibration texts than this falls back to the centre pooled across all languages.
_MIN_CALIBRATION_TEXTS = 10
# Text length in characters at which sampling noise adds as much cross-entropy variance as differences between texts.
_NOISY_LENGTH = 100
# Minimum rejection margin in bits per character. Applies even when the labelled texts have very low variance.
_MIN_MARGIN = 0.5

# Identifies one n-gram order of one model. Each language has a final model plus one per held-out fold.
_LEVEL_KEY = ["left_out", "language", "length"]
# An n-gram's counts for all of those models stay in one wide row during shuffles.
_FOLD_COUNT_COLUMNS = {
    fold: f"count_{fold - _NO_FOLD}" for fold in range(_NO_FOLD, _CALIBRATION_FOLDS)
}
# Keep slices small: counting or scoring uses several 64-bit words per character.
_SLICE_BYTES = 256 << 10
_RESULT_SCHEMA = "lang_pred string, score double, cross_entropy double, rejected boolean, n_symbols long"


class HashArray(NamedTuple):
    """A lookup table sorted by key hash and queried by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> HashArray:
        hashes = keys * _HASH_MULTIPLIER
        sort_idx = np.argsort(hashes)
        return cls(hashes[sort_idx], values[sort_idx].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        idx = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[idx] == hashes, self.values[idx], default)


class NgramLevel(NamedTuple):
    """One order of a model: each n-gram's discounted probability and each context's backoff weight."""

    discounted: HashArray
    backoff: HashArray


class Histogram(NamedTuple):
    """Observed values and the number of texts with each value."""

    values: np.ndarray
    counts: np.ndarray

    def quantile(self, q: float) -> float:
        """Estimate the ``q`` quantile for new texts. Return the maximum if there are too few samples, or 0 if empty."""
        if not len(self.values):
            return 0.0
        sort_idx = np.argsort(self.values)
        ranks = np.cumsum(self.counts[sort_idx])
        return float(
            self.values[sort_idx][
                np.searchsorted(ranks, min(q * (ranks[-1] + 1), ranks[-1]))
            ]
        )


class Calibration(NamedTuple):
    """A language's median held-out cross-entropy and the distribution of the length-normalised excess over it."""

    centre: float
    excess: Histogram
    pooled_excess: Histogram

    def margin(self, false_rejection_rate: float) -> float:
        """Return the rejection margin for the target rate, using the pooled histogram if there are too few texts."""
        has_enough = false_rejection_rate * (self.excess.counts.sum() + 1) >= 1
        return max(
            (self.excess if has_enough else self.pooled_excess).quantile(
                1 - false_rejection_rate
            ),
            _MIN_MARGIN,
        )


@dataclass(frozen=True)
class LanguageModels:
    """Per-language n-gram levels, from unigrams up, and held-out cross-entropy calibration."""

    order: int
    levels: Mapping[str, list[NgramLevel]]
    calibration: Mapping[str, Calibration] = field(default_factory=dict)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each packed n-gram's last symbol given its context, one row per language."""
        symbol_bits = 64 // self.order
        result = np.full((len(self.levels), len(ngrams)), 2.0**-symbol_bits)
        for depth in range(self.order):
            suffixes = ngrams & _mask(symbol_bits * (depth + 1))
            suffix_hashes, suffix_idx = np.unique(
                suffixes * _HASH_MULTIPLIER, return_inverse=True
            )
            context_hashes, context_idx = np.unique(
                (suffixes >> symbol_bits) * _HASH_MULTIPLIER, return_inverse=True
            )
            for row, levels in zip(result, self.levels.values()):
                row *= levels[depth].backoff.get(context_hashes, 1.0)[context_idx]
                row += levels[depth].discounted.get(suffix_hashes, 0.0)[suffix_idx]
        return result

    def bits(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's negative log-likelihood in bits, one row per language. Texts start at ``offsets``."""
        encoded = pa.array(ngrams).dictionary_encode()
        surprisal = -np.log2(self.probabilities(encoded.dictionary.to_numpy()))
        idx = encoded.indices.to_numpy().astype(np.intp)
        return np.array([np.add.reduceat(row[idx], offsets) for row in surprisal])


def fit_language_models(
    labelled_df: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    order: int = 4,
    max_ngrams: int | None = None,
) -> LanguageModels:
    """Train a model per language on all of its texts and calibrate the rejection threshold by cross-validation.

    Rows with a null language and texts without letters are ignored. Duplicate rows are counted each time. Empty
    input produces no models.

    Args:
        order: The n-gram length, from 2 to 8. Symbols are packed into 64 bits, so letters of large alphabets
            collide at orders above 4.
        max_ngrams: Optional limit on the total number of stored n-grams, trading exactness for size. By default all
            are stored, and the models must fit in a task's memory. Counts and discounts are computed before pruning.
            If a language exceeds its budget for an order, including budget unused by smaller languages, it keeps the
            most frequent n-grams and the remaining probability mass backs off to the next lower order.
    """
    if not 2 <= order <= 8:
        raise ValueError(f"The order must be from 2 to 8, not {order}")
    texts_df = labelled_df.select(
        col(text_col).alias("text"),
        col(language_col).cast("string").alias("language"),
        pmod(xxhash64(text_col), lit(_CALIBRATION_FOLDS)).alias("fold"),
    ).where("language IS NOT NULL")
    ngrams_df = _prune_with_discounts(
        _count_all_orders(_count_ngrams(texts_df, order), order),
        max_ngrams and max_ngrams // order,
    )
    final_ngrams = ngrams_df.where(col("left_out") == _NO_FOLD).toArrow()
    models = _estimate_models(final_ngrams, order)
    if not models.levels:
        return models

    folds = range(_CALIBRATION_FOLDS)
    folds_per_pass = max(_NGRAMS_PER_PASS // len(final_ngrams), 1)
    held_out = pa.concat_tables(
        _score_held_out(texts_df, ngrams_df, folds[i : i + folds_per_pass], order)
        for i in folds[::folds_per_pass]
    )
    return LanguageModels(
        order,
        models.levels,
        _calibrate(held_out, _training_entropies(final_ngrams, models)),
    )


def identify_language(
    docs_df: DataFrame,
    models: LanguageModels,
    text_col: str = "text",
    false_rejection_rate: float = 0.005,
) -> DataFrame:
    """Add document-level language predictions without a shuffle, replacing any columns with the same names.

    - ``lang_pred``: the language with the lowest ``cross_entropy``, in bits per symbol over the ``n_symbols`` scored.
      Ties are broken alphabetically.
    - ``score``: the probability of that language among the trained languages.
    - ``rejected``: whether the cross-entropy exceeds that language's threshold. The threshold is a quantile of the
      held-out cross-entropies, chosen to reject at most about ``false_rejection_rate`` of in-distribution texts.
      It is at least half a bit above the median and is higher for short texts. A language with few texts uses
      statistics pooled across all languages.

    Null texts and texts without letters are labelled ``und``, score 0 and are rejected. With no models, all texts are
    ``und``, but those with letters are not rejected, as there is no evidence to do so. Rows are scored independently.
    """
    languages = np.array([*models.levels, UNDETERMINED])
    calibrations = [models.calibration[lang] for lang in models.levels]
    centre, margin = np.array(
        [
            *((cal.centre, cal.margin(false_rejection_rate)) for cal in calibrations),
            (np.inf, 0.0),
        ]
    ).T
    symbol_table = _build_symbol_table(models.order)

    def predict_batch(texts: pa.Array) -> list:
        ngrams, lengths = _extract_ngrams(as_strings(texts), symbol_table, models.order)
        scored_idx = np.flatnonzero(lengths) if models.levels else np.array([], int)
        best_idx = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        entropy = np.full(len(texts), np.nan)
        if len(scored_idx):
            bits = models.bits(ngrams, lengths_to_offsets(lengths)[scored_idx])
            best_idx[scored_idx], entropy[scored_idx] = (
                bits.argmin(0),
                bits.min(0) / lengths[scored_idx],
            )
            # Overlapping n-grams are not independent evidence, so divide the log-likelihoods by the order.
            score[scored_idx] = 1 / np.exp2((bits.min(0) - bits) / models.order).sum(0)
        threshold = centre[best_idx] + margin[best_idx] * _entropy_scale(lengths)
        return [
            languages[best_idx],
            score,
            pa.array(entropy, from_pandas=True),
            (lengths == 0) | (entropy > threshold),
            lengths,
        ]

    return with_arrow_columns(docs_df, [text_col], predict_batch, _RESULT_SCHEMA)


def _entropy_scale(lengths: np.ndarray) -> np.ndarray:
    """Return the standard deviation of the cross-entropy at each text length, relative to very long texts."""
    return np.sqrt(1 + _NOISY_LENGTH / np.maximum(lengths, 1))


def _mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def _build_symbol_table(order: int) -> np.ndarray:
    """Map each code point to a symbol. Non-letters share one symbol, and letters are hashed into the rest."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    alphabet_size = (1 << min(64 // order, 16)) - 2
    return np.where(
        np.char.isalpha(code_points.view("U1")),
        2 + code_points % alphabet_size,
        _SPACE_SYMBOL,
    ).astype(np.uint16)


def _extract_ngrams(
    texts: list[str], symbol_table: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-grams ending at each letter and each word end, and the n-gram count per text."""
    padded = [f"{' ' * (order - 1)}{text.lower()} " for text in texts]
    offsets = lengths_to_offsets([len(text) for text in padded])[:-1]
    symbols = symbol_table.take(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    )
    is_scored = symbols != _SPACE_SYMBOL
    is_scored[1:] |= symbols[:-1] != _SPACE_SYMBOL
    keep_mask = is_scored.copy()
    keep_mask[offsets[:, None] + np.arange(order - 1)] = True

    filtered_symbols = symbols[keep_mask]
    packed = np.zeros(len(filtered_symbols) - order + 1, np.uint64)
    for pos in range(order):
        packed <<= 64 // order
        packed |= filtered_symbols[pos : pos + len(packed)]
    return packed[is_scored[keep_mask][order - 1 :]], np.add.reduceat(
        is_scored, offsets, dtype=np.int64
    )


def _count_ngrams(texts_df: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language, both over all texts and with each fold held out."""
    symbol_table = _build_symbol_table(order)

    @releasing_memory
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in (
                pa.table(batch)
                .group_by(["language", "fold"], use_threads=False)
                .aggregate([])
                .to_pylist()
            ):
                group_mask = pc.and_(
                    *(pc.equal(batch[name], value) for name, value in group.items())
                )
                group_texts = batch["text"].filter(group_mask)
                for chunk in slice_by_size(group_texts, _SLICE_BYTES):
                    chunk_ngrams = pa.array(
                        _extract_ngrams(
                            as_strings(group_texts[chunk]), symbol_table, order
                        )[0].view(np.int64)
                    )
                    ngrams, counts = chunk_ngrams.value_counts().flatten()
                    key_columns = {
                        name: pa.repeat(value, len(ngrams))
                        for name, value in group.items()
                    }
                    yield pa.record_batch(
                        {**key_columns, "ngram": ngrams, "count": counts}
                    )

    fold_sums = (
        expr(f"sum(if(fold = {fold}, 0, count)) AS {name}")
        for fold, name in _FOLD_COUNT_COLUMNS.items()
    )
    partial_counts_df = limit_arrow_batch_size(texts_df).mapInArrow(
        count_partition, "language string, fold long, ngram long, count long"
    )
    return partial_counts_df.groupBy("language", "ngram").agg(*fold_sums)


def _count_all_orders(counts_df: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's ``count`` and context ``total`` for every ``length`` and ``left_out`` fold.

    The highest order uses raw counts. Lower orders use continuation counts, the number of distinct preceding symbols.
    A context has at most one row per symbol.
    """
    symbol_bits = 64 // order
    level_dfs = [materialize_compactly(counts_df).withColumn("length", lit(order))]
    continuation_counts = [
        count_if(col(name) > 0).alias(name) for name in _FOLD_COUNT_COLUMNS.values()
    ]
    for length in range(order - 1, 0, -1):
        suffix_cols = {
            "length": lit(length),
            "ngram": col("ngram").bitwiseAND(int(_mask(symbol_bits * length))),
        }
        level_dfs.append(
            level_dfs[-1]
            .withColumns(suffix_cols)
            .groupBy("language", "length", "ngram")
            .agg(*continuation_counts)
        )
    context_window = Window.partitionBy(
        "language", "length", shiftrightunsigned("ngram", symbol_bits)
    )
    total_cols = {
        f"total_{name}": F.sum(name).over(context_window)
        for name in _FOLD_COUNT_COLUMNS.values()
    }
    stack_args = ", ".join(
        f"{fold}, {name}, total_{name}" for fold, name in _FOLD_COUNT_COLUMNS.items()
    )
    return (
        materialize_compactly(union_all(level_dfs).withColumns(total_cols))
        .selectExpr(
            "language",
            "length",
            "ngram",
            f"stack({len(_FOLD_COUNT_COLUMNS)}, {stack_args}) AS (left_out, count, total)",
        )
        .where("count > 0")
    )


def _prune_with_discounts(counts_df: DataFrame, max_per_order: int | None) -> DataFrame:
    """Add a ``discount`` estimated from all n-grams, and prune each language to its share of ``max_per_order`` if set.

    The count cutoff comes from a histogram, which avoids sorting each language's n-grams.
    """
    histogram_df = materialize_compactly(
        counts_df.groupBy(*_LEVEL_KEY, floor(4 * log2("count")).alias("band")).agg(
            count("*").alias("ngrams"),
            F.min("count").alias("lowest"),
            expr("count_if(count = 1) AS once"),
            expr("count_if(count = 2) AS twice"),
        )
    )
    within_budget = lit(True)
    if max_per_order is not None:
        frequency_window = Window.partitionBy(*_LEVEL_KEY).orderBy(desc("band"))
        within_budget = F.sum("ngrams").over(frequency_window) <= _ngram_budget(
            histogram_df, max_per_order
        )
    n1, n2 = F.sum("once") + 1, F.sum("twice") + 1
    cutoffs_df = (
        histogram_df.withColumn("lowest", when(within_budget, col("lowest")))
        .groupBy(*_LEVEL_KEY)
        .agg(F.min("lowest").alias("lowest"), (n1 / (n1 + 2 * n2)).alias("discount"))
    )
    return (
        counts_df.join(broadcast_if_small(cutoffs_df), _LEVEL_KEY)
        .where("count >= lowest")
        .drop("lowest")
    )


def _ngram_budget(histogram_df: DataFrame, max_per_order: int) -> Column:
    """Return the per-language n-gram budget for a row's ``length``, reallocating what smaller languages leave unused."""
    sizes_df = (
        histogram_df.where(col("left_out") == _NO_FOLD)
        .groupBy(*_LEVEL_KEY)
        .agg(F.sum("ngrams").alias("ngrams"))
    )
    budget = lit(0)
    for length, sorted_sizes in (
        sizes_df.groupBy("length").agg(sort_array(collect_list("ngrams"))).collect()
    ):
        fair_shares = (
            max_per_order - lengths_to_offsets(sorted_sizes)[:-1]
        ) // np.arange(len(sorted_sizes), 0, -1)
        budget = when(col("length") == length, int(fair_shares.max())).otherwise(budget)
    return budget


def _estimate_models(ngram_table: pa.Table, order: int) -> LanguageModels:
    levels = {}
    for lang in sorted(ngram_table["language"].unique().to_pylist()):
        lang_table = ngram_table.filter(pc.equal(ngram_table["language"], lang))
        levels[lang] = [
            _build_level(
                lang_table.filter(pc.equal(lang_table["length"], depth + 1)),
                64 // order,
            )
            for depth in range(order)
        ]
    return LanguageModels(order, levels)


def _build_level(ngram_table: pa.Table, symbol_bits: int) -> NgramLevel:
    """Build one model order. A context's backoff mass is its discounts plus the full counts of its pruned n-grams."""
    ngrams, counts, totals, discounts = (
        ngram_table[name].to_numpy() for name in ("ngram", "count", "total", "discount")
    )
    ngrams = ngrams.view(np.uint64)
    contexts, first_idx, context_idx = np.unique(
        ngrams >> symbol_bits, return_index=True, return_inverse=True
    )
    backoff_mass = (
        totals[first_idx]
        - np.bincount(context_idx, counts)
        + np.bincount(context_idx, discounts)
    )
    return NgramLevel(
        HashArray.of(ngrams, (counts - discounts) / totals),
        HashArray.of(contexts, backoff_mass / totals[first_idx]),
    )


def _score_held_out(
    texts_df: DataFrame, ngrams_df: DataFrame, folds: range, order: int
) -> pa.Table:
    """Score the held-out texts of the given folds and return a histogram by language, length and entropy.

    Misclassified texts are excluded: they represent neither the labelled nor the predicted language, and would loosen
    the threshold of a near-uniform model.
    """
    symbol_table = _build_symbol_table(order)
    broadcast_models = texts_df.sparkSession.sparkContext.broadcast(
        {
            fold: _estimate_models(
                ngrams_df.where(col("left_out") == fold).toArrow(), order
            )
            for fold in folds
        }
    )

    @releasing_memory
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, models in broadcast_models.value.items():
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                for chunk in slice_by_size(fold_batch["text"], _SLICE_BYTES):
                    ngrams, lengths = _extract_ngrams(
                        as_strings(fold_batch["text"][chunk]), symbol_table, order
                    )
                    if models.levels and len(scored_idx := np.flatnonzero(lengths)):
                        bits = models.bits(
                            ngrams, lengths_to_offsets(lengths)[scored_idx]
                        )
                        labels = fold_batch["language"][chunk].take(scored_idx)
                        predictions = np.array([*models.levels])[bits.argmin(0)]
                        columns = [
                            labels,
                            predictions,
                            lengths[scored_idx],
                            bits.min(0),
                        ]
                        yield pa.record_batch(
                            columns, ["language", "winner", "length", "bits"]
                        )

    histogram = (
        limit_arrow_batch_size(texts_df.where(col("fold").isin(*folds)))
        .mapInArrow(
            score_partition, "language string, winner string, length long, bits double"
        )
        .where("winner = language")
        .groupBy(
            "language",
            expr("pow(2, round(4 * log2(length)) / 4) AS length"),
            expr("ceil(100 * bits / length) / 100D AS entropy"),
        )
        .count()
        .toArrow()
    )
    broadcast_models.destroy()
    return histogram


def _training_entropies(
    final_ngrams: pa.Table, models: LanguageModels
) -> dict[str, float]:
    """Compute each language's cross-entropy on its stored training n-grams."""
    entropies = {}
    for lang, levels in models.levels.items():
        lang_table = final_ngrams.filter(
            (pc.field("language") == lang) & (pc.field("length") == models.order)
        )
        ngrams = lang_table["ngram"].to_numpy().view(np.uint64)
        counts = lang_table["count"].to_numpy()
        surprisal = -np.log2(
            LanguageModels(models.order, {lang: levels}).probabilities(ngrams)[0]
        )
        entropies[lang] = float(surprisal @ counts / max(counts.sum(), 1))
    return entropies


def _calibrate(
    held_out: pa.Table, train_entropies: Mapping[str, float]
) -> dict[str, Calibration]:
    """Calibrate each language. With too few texts, the centre is the pooled median, floored at the training entropy."""
    languages, lengths, entropies, counts = (
        column.to_numpy() for column in held_out.columns
    )
    indices_by_lang = {
        lang: np.flatnonzero(languages == lang) for lang in train_entropies
    }
    pooled_median = Histogram(entropies, counts).quantile(0.5)
    centres = {}
    excess = np.zeros(len(counts))
    for lang, idx in indices_by_lang.items():
        has_enough = counts[idx].sum() >= _MIN_CALIBRATION_TEXTS
        median = Histogram(entropies[idx], counts[idx]).quantile(0.5)
        centres[lang] = (
            median if has_enough else max(pooled_median, train_entropies[lang])
        )
        excess[idx] = (entropies[idx] - median) / _entropy_scale(lengths[idx])
    pooled_excess = Histogram(excess, counts)
    return {
        lang: Calibration(
            centres[lang], Histogram(excess[idx], counts[idx]), pooled_excess
        )
        for lang, idx in indices_by_lang.items()
    }
