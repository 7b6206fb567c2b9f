"""Secret detection and redaction using only Spark built-in functions, with no shuffle.

Regular expressions detect secrets with a known format. Other long tokens are tested for randomness against their
inferred encoding, using chi-squared uniformity tests, a runs test and a serial-correlation test. Generated keys pass
these tests, while words, names and paths do not. Short tokens can pass by chance and long texts contain many
candidates, so each text's findings are filtered with length-weighted false discovery rate (FDR) control.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_prepend,
    array_sort,
    cbrt,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    exp,
    greatest,
    instr,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    signum,
    size,
    split,
    sqrt,
    struct,
    substring,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

from quotemill.functions.documents import let
from quotemill.llm.batches import with_struct_fields

# Secret kinds, in tie-break order for spans with the same start. The last kind comes from the randomness tests.
KINDS = ("assign", "access", "hex", "random")

# Known formats: credential assignments, cloud access key ids, and hexadecimal keys or digests.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = r"[0-9a-f]{16,}"
_TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}"

# Encoding alphabets from smallest to largest: hex (lower, upper), base32, base36 (lower, upper), base62 and base64.
_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    digits + ascii_lowercase,
    digits + ascii_uppercase,
    ascii_uppercase + ascii_lowercase + digits,
    ascii_uppercase + ascii_lowercase + digits + "+/",
)

# For a random token, the combined statistic is roughly chi-squared with _DEGREES degrees of freedom and exceeds
# _RANDOM_LIMIT with probability about 1e-6. For ordinary text, it grows by at least _TEXT_EXCESS per character.
_DEGREES = 5
_RANDOM_LIMIT = 36.0
_TEXT_EXCESS = 0.8


def scan_secrets(docs: DataFrame, text: str = "text", fdr: float = 0.05) -> DataFrame:
    """Add or replace ``secrets``: the spans detected in the full text, sorted by start and then kind.

    Each span has a ``kind`` from ``KINDS`` and zero-based code point offsets ``start`` and ``end`` (exclusive). Spans
    of different kinds may overlap, but a random token contained in another span is dropped. A null or empty text has
    no spans. Rows are scanned independently, so duplicate rows get identical results.

    Args:
        fdr: False discovery rate: the expected fraction of a text's ``random`` spans that may be ordinary text.
    """
    content = coalesce(col(text), lit(""))

    def has_long_value(match: Column) -> Column:
        return (
            F.length(regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    def add_random_spans(pattern_spans: Column) -> Column:
        random_spans = _to_spans(
            "random", _select_random_tokens(_find_matches(content, _TOKEN_PATTERN), fdr)
        )
        return let(
            array_sort(concat(pattern_spans, random_spans)), _drop_covered_random_spans
        )

    pattern_spans = concat(
        _to_spans(
            "assign",
            F.filter(_find_matches(content, _ASSIGNMENT_PATTERN), has_long_value),
        ),
        _to_spans("access", _find_matches(content, _ACCESS_KEY_PATTERN)),
        _to_spans("hex", _find_matches(content, _HEX_PATTERN)),
    )
    spans = transform(
        let(pattern_spans, add_random_spans), lambda span: span.dropFields("rank")
    )
    return with_struct_fields(docs, struct(spans.alias("secrets")), ["secrets"])


def redacted(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each group of overlapping spans with a single ``mask``. Text without spans is returned unchanged."""

    def redact(utf32: Column, max_ends: Column) -> Column:
        # UTF-32 uses four bytes per code point, so any offset can be located in constant time. The decoder strips
        # one leading byte order mark, so prepend one to each slice.
        def slice_text(start: Column, end: Column) -> Column:
            code_points = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BOM_UTF32_BE), code_points), "UTF-32")

        def mask_span(span: Column, i: Column) -> Column:
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), lit(mask)),
            )

        suffix = slice_text(element_at(max_ends, -1), F.length(text))
        return concat(array_join(transform(secrets, mask_span), ""), suffix)

    masked = let(
        encode(text, "UTF-32"),
        lambda utf32: let(_running_max_end(secrets), lambda ends: redact(utf32, ends)),
    )
    return when(size(secrets) > 0, masked).otherwise(text)


def randomness_tests(token: Column) -> Column:
    """Return a struct of test statistics for a token of base64 characters. Random tokens score low.

    ``symbols`` and ``classes`` measure deviation from uniform use of the inferred alphabet, by character and by
    character class (uppercase, lowercase, other). ``runs`` is the squared z-score of the number of runs above and
    below the alphabet's midpoint. ``serial`` is the squared z-score of the correlation between adjacent characters.
    """

    def compute_statistics(body: Column, alphabet: Column, values: Column) -> Column:
        n = F.length(body).cast("double")
        k = F.length(alphabet)
        counts = transform(
            split(alphabet, ""), lambda symbol: n - F.length(replace(body, symbol))
        )
        chi_squared = _total(transform(counts, lambda count: count * count)) * k / n - n
        # The Wilson-Hilferty cube-root transformation converts a chi-squared statistic to a z-score.
        variance = 2 / (9 * (k - 1))
        z_score = greatest(
            (cbrt(chi_squared / (k - 1)) - 1 + variance) / sqrt(variance), lit(0.0)
        )

        def score_class(pattern: str) -> Column:
            observed = regexp_count(body, lit(pattern))
            expected = n * regexp_count(alphabet, lit(pattern)) / k
            return coalesce(
                try_divide(F.pow(observed - expected, 2), expected), lit(0.0)
            )

        def sum_adjacent_pairs(pair_fn: Callable[[Column, Column], Column]) -> Column:
            num_pairs = F.length(body) - 1
            return _total(
                zip_with(
                    F.slice(values, 1, num_pairs),
                    F.slice(values, 2, num_pairs),
                    pair_fn,
                )
            )

        return struct(
            F.pow(z_score, 2).alias("symbols"),
            (
                score_class("[A-Z]") + score_class("[a-z]") + score_class("[^A-Za-z]")
            ).alias("classes"),
            try_divide(
                F.pow(sum_adjacent_pairs(lambda a, b: signum(a * b)), 2), n - 1
            ).alias("runs"),
            try_divide(
                F.pow(sum_adjacent_pairs(lambda a, b: a * b) * 12 / (k * k - 1), 2),
                n - 1,
            ).alias("serial"),
        )

    def run_tests(body: Column, alphabet: Column) -> Column:
        midpoint = (F.length(alphabet) + 1) / 2
        centred = transform(
            split(body, ""), lambda symbol: instr(alphabet, symbol) - midpoint
        )
        return let(centred, lambda values: compute_statistics(body, alphabet, values))

    # Normalize URL-safe base64 to the standard alphabet and strip padding.
    return let(
        translate(token, "-_=", "+/"),
        lambda body: let(_infer_alphabet(body), lambda a: run_tests(body, a)),
    )


def _infer_alphabet(body: Column) -> Column:
    """Return the smallest alphabet covering the token, or base64 for single-case letters, which indicate a word."""
    smallest = coalesce(
        *(when(body.rlike(f"^[{alphabet}]*+$"), alphabet) for alphabet in _ALPHABETS)
    )
    return when(body.rlike("^(?:[a-z]*+|[A-Z]*+)$"), _ALPHABETS[-1]).otherwise(smallest)


def _select_random_tokens(tokens: Column, fdr: float) -> Column:
    """Select the tokens that test as random, using the Benjamini-Hochberg procedure weighted by token length.

    The null hypothesis is that a token is ordinary text. Its statistic is then noncentral chi-squared, and the square
    root is approximately normal with a mean that grows with token length. The p-value is the lower-tail probability.
    """

    def score_token(token: Column, total_length: Column) -> Column:
        length = token["end"] - token["start"]

        def to_weighted_p(statistic: Column) -> Column:
            p_value = _normal_cdf(
                sqrt(statistic) - sqrt(_DEGREES - 1 + _TEXT_EXCESS * length)
            )
            return when(
                statistic <= _RANDOM_LIMIT, p_value * total_length / length
            ).otherwise(float("inf"))

        score = let(
            randomness_tests(token["value"]),
            lambda s: s.symbols + s.classes + s.runs + s.serial,
        )
        return struct(
            let(score, to_weighted_p).alias("p"),
            token["start"].alias("start"),
            token["end"].alias("end"),
        )

    def apply_step_up(ranked: Column) -> Column:
        passing_ranks = transform(
            ranked, lambda token, i: when(token["p"] <= fdr * (i + 1), i + 1)
        )
        return F.slice(ranked, 1, coalesce(array_max(passing_ranks), lit(0)))

    def rank_by_p_value(matches: Column) -> Column:
        num_chars = _total(
            transform(matches, lambda token: token["end"] - token["start"])
        )
        return let(
            num_chars,
            lambda total: array_sort(
                transform(matches, lambda token: score_token(token, total))
            ),
        )

    return let(let(tokens, rank_by_p_value), apply_step_up)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as ``(start, end, value)``, with offsets derived from gap lengths."""

    def add_offsets(values: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            def build_span(value: Column, end: Column) -> Column:
                return struct(
                    (end - F.length(value)).alias("start"),
                    end.alias("end"),
                    value.alias("value"),
                )

            return zip_with(values, ends, build_span)

        gaps = when(
            size(values) > 0, F.slice(split(text, pattern), 1, size(values))
        ).otherwise(values)
        lengths = zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return build_spans(_prefix_scan(lengths, lambda acc, x: acc + x))

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _to_spans(kind: str, matches: Column) -> Column:
    def build_span(match: Column) -> Column:
        rank = lit(KINDS.index(kind)).alias("rank")
        return struct(
            match["start"].alias("start"),
            rank,
            match["end"].alias("end"),
            lit(kind).alias("kind"),
        )

    return transform(matches, build_span)


def _running_max_end(spans: Column) -> Column:
    """For each sorted span, return the maximum end offset of the preceding spans, then append the overall maximum."""
    return _prefix_scan(
        array_prepend(transform(spans, lambda span: span["end"]), 0), greatest
    )


def _drop_covered_random_spans(spans: Column) -> Column:
    return let(
        _running_max_end(spans),
        lambda max_ends: F.filter(
            spans,
            lambda span, i: (span["kind"] != "random") | (span["end"] > max_ends[i]),
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's running sum or maximum in O(log n) passes by doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(x, acc[i - stride]))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return let(values, scan)


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normal_cdf(z_score: Column) -> Column:
    """Approximate the standard normal CDF with Bowling's logistic formula (absolute error below 0.0002)."""
    return 1 / (1 + exp(-1.5976 * z_score - 0.07056 * F.pow(z_score, 3)))
