"""A toxicity classifier trained to be insensitive to which identity group a text mentions.

The model is a sparse logistic regression on words and word prefixes. Some groups appear mostly in abusive training
examples, so a naive model learns that their names are toxic. To reduce this bias, each labelled sentence with an
identity term is paired with a copy that swaps the term, and the squared logit difference is penalised. This is
counterfactual logit pairing (Garg et al., "Counterfactual Fairness in Text Classification through Robustness", 2019).
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, expr, lit, xxhash64

from quotemill.llm.batches import (
    as_strings,
    limit_arrow_batch_size,
    lengths_to_offsets,
    concat_ranges,
    releasing_memory,
    slice_by_size,
    with_arrow_columns,
)
from quotemill.operators.groups import materialize_compactly, union_all

# Groups of interchangeable identity terms. The last entry in each group is a neutral term.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "transgender",
        "trans",
        "homosexual",
        "heterosexual",
        "straight",
        "local",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "protestant",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
        "local",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "hispanic",
        "mexican",
        "chinese",
        "indian",
        "local",
    ),
    (
        "female",
        "male",
        "nonbinary",
        "disabled",
        "blind",
        "deaf",
        "autistic",
        "elderly",
        "local",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
        "people",
    ),
    (
        "women",
        "men",
        "gays",
        "lesbians",
        "immigrants",
        "refugees",
        "asians",
        "africans",
        "arabs",
        "mexicans",
        "people",
    ),
    ("woman", "man", "immigrant", "refugee", "jew", "person"),
)

# Word prefixes of these lengths act as stems, so one feature covers all inflections.
_STEM_LENGTHS = range(4, 9)
# Minimum G statistic against the label for a term to be a candidate feature (p = 0.01).
_MIN_G_STATISTIC = 6.63
# Term counts get roughly full weight up to _DAMPING occurrences, and in texts of up to _SHORT_TEXT_WORDS words.
_DAMPING, _SHORT_TEXT_WORDS = 4, 100
_RIDGE_PENALTY = 1.0
_TOLERANCE = 1e-4
_SENTENCE = re.compile(r"[^.!?\n]+")


class SparseMatrix(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model whose logit is ``bias`` plus the weighted sum of the term features.

    ``terms`` maps each term to its baseline rate: the occurrences per word that are plausible in non-toxic text.
    Terms ending in ``*`` are stems.
    """

    terms: dict[str, float]
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    max_per_class: int = 10_000,
    max_terms: int = 1_000,
) -> ToxicityModel:
    """Fit a toxicity model on the full text of a bounded sample of the labelled documents.

    Spark selects the predictive terms and builds the training examples and their counterfactuals. Only these sparse
    rows, with at most ``max_terms`` entries each, are collected to the driver for fitting.

    Labels other than 0 and 1, null keys and labels without a matching document are ignored. Texts are deduplicated
    and count as toxic if any duplicate is labelled toxic. Without toxic examples, the model flags nothing.

    Args:
        identity_terms: Groups of interchangeable lowercase terms.
        pairing: Weight of a counterfactual's squared logit difference, relative to an example's loss. 0 disables it.
        max_per_class: Maximum number of texts sampled from each class, selected by hash.
        max_terms: Maximum number of terms in the model, keeping those most associated with toxic texts.
    """
    sample = materialize_compactly(
        _sample_labelled_docs(
            limit_arrow_batch_size(docs), labels, key, text, label, max_per_class
        )
    )
    terms = _select_predictive_terms(sample, max_terms)
    rows = (
        _build_training_rows(sample, terms, identity_terms)
        .toArrow()
        .sort_by([("id", "ascending"), ("kind", "ascending")])
    )
    weights, bias = _minimise_loss(rows, len(terms), pairing)
    return ToxicityModel(
        dict(compress(terms.items(), weights)), weights[weights > 0], bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``toxicity``: a score from 0 to 1 for the full text. Requires no shuffle.

    A null or empty text scores the same as a text with no predictive terms. Rows are scored independently.
    """

    def score_batch(texts: pa.Array) -> list:
        features = _compute_features(as_strings(texts), model.terms)
        logits = model.bias + np.bincount(
            features.rows, features.values * model.weights[features.columns], len(texts)
        )
        return [_sigmoid(logits)]

    return with_arrow_columns(docs, [text], score_batch, "toxicity double")


def swap_identities(
    text: str, groups: Sequence[Sequence[str]], neutral: bool
) -> tuple[str, str]:
    """Return the lowercased sentences of ``text`` that contain identity terms, and a copy with those terms swapped.

    If ``neutral``, each term is replaced with its group's last word. Otherwise it is replaced with another word from
    the group, chosen at random using the text as the seed.
    """
    term_groups = {term: group for group in groups for term in group[:-1]}
    sentences = _SENTENCE.findall(text.lower())
    original = ". ".join(
        part
        for part in sentences
        if not term_groups.keys().isdisjoint(re.findall(r"\w+", part))
    )
    rng = random.Random(original)
    replacements = {
        term: (
            group[-1]
            if neutral
            else rng.choice([other for other in group if other != term])
        )
        for term, group in term_groups.items()
        if term in original
    }
    return original, re.sub(
        r"\w+", lambda match: replacements.get(match[0], match[0]), original
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _count_terms(
    texts: list[str], vocabulary: pa.Array | None = None
) -> tuple[SparseMatrix, np.ndarray, pa.Array]:
    """Return the document-term counts, each text's word count and the vocabulary (all terms if none is given)."""
    tokens = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    encoded = tokens.flatten().dictionary_encode()

    # Split each distinct whitespace-delimited token into terms only once.
    word_lists = pc.split_pattern_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+"
    )
    words = word_lists.flatten()
    parent_indices = pc.list_parent_indices(word_lists).to_numpy()
    word_lengths = pc.utf8_length(words).to_numpy()
    terms = [words.filter(word_lengths > 0)]
    token_ids = [parent_indices[word_lengths > 0]]
    for length in _STEM_LENGTHS:
        terms.append(
            pc.utf8_replace_slice(
                words.filter(word_lengths >= length), length, 1 << 31, "*"
            )
        )
        token_ids.append(parent_indices[word_lengths >= length])
    terms = pa.concat_arrays(terms)
    token_ids = np.concatenate(token_ids)
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    term_ids, token_ids = term_ids[term_ids >= 0], token_ids[term_ids >= 0]
    term_ids = term_ids[np.argsort(token_ids, kind="stable")]
    sizes = np.bincount(token_ids, minlength=len(word_lists))

    codes = encoded.indices.to_numpy()
    num_terms = max(len(vocabulary), 1)
    rows = np.repeat(pc.list_parent_indices(tokens).to_numpy(), sizes[codes])
    cells, counts = np.unique(
        rows * num_terms
        + term_ids[concat_ranges(lengths_to_offsets(sizes)[codes], sizes[codes])],
        return_counts=True,
    )
    return (
        SparseMatrix(cells // num_terms, cells % num_terms, counts),
        pc.list_value_length(tokens).to_numpy(),
        vocabulary,
    )


def _compute_features(texts: list[str], terms: Mapping[str, float]) -> SparseMatrix:
    """Compute the features: each term's log-scaled count in excess of its baseline.

    Subtracting the baseline stops incidental matches from accumulating in long texts. The excess is only weakly
    normalized by length, so an abusive passage is still detected in a long text.
    """
    (rows, columns, counts), lengths, _ = _count_terms(
        texts, pa.array(list(terms), pa.large_string())
    )
    excess = np.maximum(
        counts - np.array(list(terms.values()))[columns] * lengths[rows], 0
    )
    return SparseMatrix(
        rows,
        columns,
        _DAMPING
        * np.log1p(excess / np.cbrt(1 + lengths[rows] / _SHORT_TEXT_WORDS) / _DAMPING),
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, limit: int
) -> DataFrame:
    def sample_per_class(df: DataFrame, by: str) -> DataFrame:
        return union_all(
            df.filter(cond).orderBy(xxhash64(by), by).limit(limit)
            for cond in ("toxic", "NOT toxic")
        )

    parsed = labels.select(
        col(key).alias("key"), col(label).try_cast("double").alias("mark")
    )
    classes = (
        parsed.filter("key IS NOT NULL AND mark IN (0, 1)")
        .groupBy("key")
        .agg(expr("max(mark) = 1 AS toxic"))
    )
    texts = docs.select(col(key).alias("key"), coalesce(text, lit("")).alias("text"))
    sampled_keys = sample_per_class(
        classes.join(texts.select("key").distinct(), "key"), "key"
    )
    deduplicated = materialize_compactly(
        texts.join(broadcast(sampled_keys), "key")
        .groupBy(xxhash64("text").alias("id"), "text")
        .agg(F.max("toxic").alias("toxic"))
    )
    # Multiple texts can share a key, so apply the per-class limit to the texts as well.
    return deduplicated.join(
        broadcast(sample_per_class(deduplicated.select("id", "toxic"), "id")),
        ["id", "toxic"],
    )


def _select_predictive_terms(sample: DataFrame, limit: int) -> dict[str, float]:
    """Select the terms that occur in a larger fraction of toxic than non-toxic texts, ranked by G statistic.

    Each term maps to its baseline rate: twice a conservative estimate of its rate in non-toxic texts.
    """
    num_toxic, num_clean, num_clean_words = sample.selectExpr(
        "count_if(toxic)",
        "count_if(NOT toxic)",
        r"sum(if(toxic, 0, size(split(text, '\\s+'))))",
    ).first()

    @releasing_memory
    def count_terms_by_class(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(batch["text"]):
                matrix, _, terms = _count_terms(as_strings(batch["text"][chunk]))
                is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)[
                    matrix.rows
                ]
                weights = {
                    "toxic": is_toxic,
                    "clean": ~is_toxic,
                    "clean_uses": ~is_toxic * matrix.values,
                }
                sums = {
                    name: np.bincount(matrix.columns, w, len(terms)).astype(int)
                    for name, w in weights.items()
                }
                yield pa.record_batch({"term": terms.cast(pa.string()), **sums})

    def g_term_sql(observed: str, row_sum: str, col_sum: int) -> str:
        return f"coalesce(({observed}) * ln(try_divide(({observed}) * {num_toxic + num_clean}, ({row_sum}) * {col_sum})), 0)"

    present = "toxic + clean"
    absent = f"{num_toxic + num_clean} - toxic - clean"
    g_terms = [
        g_term_sql("toxic", present, num_toxic),
        g_term_sql("clean", present, num_clean),
    ]
    g_terms += [
        g_term_sql(f"{num_toxic} - toxic", absent, num_toxic),
        g_term_sql(f"{num_clean} - clean", absent, num_clean),
    ]
    ranked = (
        sample.mapInArrow(
            count_terms_by_class, "term string, toxic long, clean long, clean_uses long"
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("toxic", "clean", "clean_uses")))
        .filter(f"toxic * {num_clean} > clean * {num_toxic}")
        .withColumn("evidence", 2 * expr(" + ".join(g_terms)))
        .filter(col("evidence") >= _MIN_G_STATISTIC)
        .orderBy(desc("evidence"), "term")
    )
    return {
        row.term: 2 * (row.clean_uses + 2) / num_clean_words
        for row in ranked.take(limit)
    }


def _build_training_rows(
    sample: DataFrame, terms: Mapping[str, float], groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Build each text's features (``kind`` 0 or 1, its label) and their deltas for random (2) and neutral (3) swaps."""

    @releasing_memory
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_terms = max(len(terms), 1)

        def compute_deltas(texts: list[str], neutral: bool) -> SparseMatrix:
            pairs = [swap_identities(text, groups, neutral) for text in texts]
            original, swapped = (
                _compute_features(list(variant), terms) for variant in zip(*pairs)
            )
            flat_indices = np.concatenate(
                [
                    matrix.rows * num_terms + matrix.columns
                    for matrix in (original, swapped)
                ]
            )
            cells, inverse = np.unique(flat_indices, return_inverse=True)
            delta = np.bincount(
                inverse, np.concatenate([-original.values, swapped.values])
            )
            return SparseMatrix(
                cells[delta != 0] // num_terms,
                cells[delta != 0] % num_terms,
                delta[delta != 0],
            )

        def to_batch(
            ids: pa.Array, kinds: np.ndarray, matrix: SparseMatrix
        ) -> pa.RecordBatch:
            offsets = lengths_to_offsets(
                np.bincount(matrix.rows, minlength=len(ids))
            ).astype(np.int32)
            columns = pa.ListArray.from_arrays(offsets, matrix.columns.astype(np.int32))
            values = pa.ListArray.from_arrays(offsets, matrix.values.astype(np.float32))
            return pa.record_batch(
                [ids, kinds.astype(np.int32), columns, values],
                ["id", "kind", "columns", "values"],
            )

        for batch in batches:
            for chunk in slice_by_size(batch["text"]):
                ids, texts = batch["id"][chunk], as_strings(batch["text"][chunk])
                yield to_batch(
                    ids,
                    batch["toxic"][chunk].to_numpy(zero_copy_only=False),
                    _compute_features(texts, terms),
                )
                for kind, neutral in ((2, False), (3, True)):
                    yield to_batch(
                        ids, np.full(len(ids), kind), compute_deltas(texts, neutral)
                    )

    rows = sample.mapInArrow(
        featurize, "id long, kind int, columns array<int>, values array<float>"
    )
    return rows.filter("kind < 2 OR size(columns) > 0")


def _minimise_loss(
    rows: pa.Table, num_terms: int, pairing: float
) -> tuple[np.ndarray, float]:
    """Minimise the sum of the log loss, the logit pairing penalty and a ridge penalty by coordinate descent.

    Class weights are balanced, however rare toxic examples are. Term weights are non-negative, so harmless words
    cannot offset abuse. One synthetic non-toxic example with no terms keeps the bias negative when the labels are
    uninformative.
    """
    kinds = np.append(rows["kind"].to_numpy(), 0)
    is_pair = kinds > 1
    sample_weights = np.where(
        kinds == 1, np.sum(kinds == 0) / max(np.sum(kinds == 1), 1), 1.0
    )
    sample_weights[is_pair] = pairing * sample_weights.max()
    columns, values = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("columns", "values")
    )
    row_indices = np.repeat(
        np.arange(len(rows)), pc.list_value_length(rows["columns"]).to_numpy()
    )
    by_column = np.split(
        np.argsort(columns, kind="stable"),
        np.cumsum(np.bincount(columns, minlength=num_terms)),
    )[:-1]
    column_entries = [
        (row_indices[indices], values[indices].astype(float)) for indices in by_column
    ]
    column_entries.append((np.flatnonzero(~is_pair), np.ones(np.sum(~is_pair))))
    weights = np.zeros(num_terms + 1)
    logits = np.zeros(len(kinds))

    def update_weight(column: int) -> float:
        """Update one weight using a Newton step with backtracking, and return the decrease in loss."""
        (indices, x), weight = column_entries[column], weights[column]
        z = logits[indices]
        y = kinds[indices] == 1
        pair_mask = is_pair[indices]
        row_weights = sample_weights[indices]
        lower_bound = 0.0 if column < num_terms else -np.inf

        def compute_loss(step: float) -> float:
            new_logits = z + step * x
            losses = np.where(
                pair_mask, new_logits**2, np.logaddexp(0, new_logits) - y * new_logits
            )
            return losses @ row_weights + _RIDGE_PENALTY / 2 * (weight + step) ** 2

        p = _sigmoid(z)
        gradient = (
            np.where(pair_mask, 2 * z, p - y) @ (row_weights * x)
            + _RIDGE_PENALTY * weight
        )
        hessian = (
            np.where(pair_mask, 2, p * (1 - p)) @ (row_weights * x**2) + _RIDGE_PENALTY
        )
        step = max(-gradient / hessian, lower_bound - weight)
        if not step:
            return 0.0
        current_loss = compute_loss(0.0)
        while (improvement := current_loss - compute_loss(step)) < 0:
            step /= 2
        weights[column] += step
        logits[indices] += step * x
        return improvement

    # The objective starts at this value and is bounded below by zero, so improvements must fall under the tolerance.
    objective = np.log(2) * sample_weights[~is_pair].sum()
    while (
        total_improvement := sum(map(update_weight, [num_terms, *range(num_terms)]))
    ) > _TOLERANCE * objective:
        objective -= total_improvement
    return weights[:-1], float(weights[-1])
