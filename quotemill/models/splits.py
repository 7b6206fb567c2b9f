"""Stock split detection and adjustment for series without a provider-adjusted close."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    ln,
    product,
    rint,
    when,
)

from quotemill.functions.numbers import relative_change
from quotemill.operators.series import (
    date_ordered_window,
    median_of_five,
    cumulative_window,
)

# 3:2 is the smallest common split; smaller jumps are indistinguishable from ordinary price moves.
MIN_LOG_JUMP = math.log(1.4)
# The day's return adds noise to the ratio, so allow this multiple of the ticker's typical move, clamped to the limits.
TOLERATED_MOVES = 6
TOLERANCE_LIMITS = (0.03, 0.15)


def adjust_for_splits(bars: DataFrame) -> DataFrame:
    """Back-adjust each bar's price to the share count on the ticker's last day.

    A split is an overnight jump in the close, in either direction, by approximately an integer or half-integer ratio
    such as 3:1 or 5:2. Unlike a bad price, it shifts the price level between the preceding and following weeks.
    Unlike a crash, it is fully reflected in the open.

    ``split_ratio`` is the number of new shares per old share, set on the first day after an inferred split; splits
    already adjusted by the provider are not reported. A jump at either end of a series could be a single bad price,
    so it is reported as ``unconfirmed_ratio`` and not applied. ``adjusted_price`` is ``price`` times
    ``adjustment_factor``. Discontinuities from switching between adjusting and non-adjusting providers are also
    corrected.
    """
    jumps = _with_neighbour_log_ratios(bars).withColumn(
        "ratio", when(_is_split_candidate(), _infer_split_ratio())
    )
    is_confirmed = "jump_from_earlier IS NOT NULL AND jump_to_later IS NOT NULL"
    splits = jumps.selectExpr(
        "*",
        f"if({is_confirmed}, ratio, NULL) AS split_ratio",
        f"if({is_confirmed}, NULL, ratio) AS unconfirmed_ratio",
    )

    basis_ratio = when(
        ~col("already_adjusted") & (F.abs("basis_change") >= MIN_LOG_JUMP),
        exp("basis_change"),
    )
    shares = product(
        coalesce("split_ratio", lit(1.0)) * coalesce(basis_ratio, lit(1.0))
    )
    window = date_ordered_window("ticker")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        splits.select(
            "ticker",
            "full_date",
            "price",
            "split_ratio",
            "unconfirmed_ratio",
            (
                shares.over(cumulative_window("ticker")) / shares.over(unbounded_window)
            ).alias("adjustment_factor"),
        )
        .withColumn("adjusted_price", expr("price * adjustment_factor"))
        .withColumn(
            "adjusted_return",
            relative_change("adjusted_price", lag("adjusted_price").over(window)),
        )
    )


def _with_neighbour_log_ratios(bars: DataFrame) -> DataFrame:
    """Add log ratios (earlier over later) between neighbouring closes, skipping bars without a valid price.

    ``basis`` is the provider's log adjustment to the close. It is the median over the nearest adjusted bars and
    requires at least three, so a single bad value cannot be mistaken for a basis change.
    """
    log_close = col("level")
    window = date_ordered_window("ticker", "is_priced")
    basis_window = date_ordered_window("ticker", "is_priced", "is_adjusted")
    has_min_bars = count("*").over(basis_window.rowsBetween(-2, 2)) >= 3
    with_basis = (
        bars.withColumn("level", expr("if(price > 0, ln(close_price), NULL)"))
        .withColumns(
            {"is_priced": isnotnull("level"), "is_adjusted": isnotnull("adj_close")}
        )
        .repartition("ticker")
        .withColumn(
            "basis",
            when(
                has_min_bars, median_of_five(ln("price") - log_close, basis_window, -2)
            ).otherwise(0.0),
        )
    )
    jumps = with_basis.withColumns(
        {
            "jump": lag(log_close).over(window) - log_close,
            "jump_from_earlier": lag(log_close, 2).over(window) - log_close,
            "jump_to_later": lag(log_close).over(window) - lead(log_close).over(window),
            "lasting_jump": median_of_five(log_close, window, -5)
            - median_of_five(log_close, window, 0),
            "basis_change": lag("basis").over(window) - col("basis"),
            "already_adjusted": isnotnull("adj_close")
            & lag("adj_close").over(window).isNotNull(),
        }
    )
    ordinary_move = when(F.abs("jump") < MIN_LOG_JUMP, F.abs("jump"))
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return jumps.withColumn("typical_move", avg(ordinary_move).over(unbounded_window))


def _infer_split_ratio() -> Column:
    """Match the jump to an integer ratio, or else a half-integer one. Return null if neither is within tolerance."""
    min_tolerance, max_tolerance = map(lit, TOLERANCE_LIMITS)
    tolerance = least(
        greatest(TOLERATED_MOVES * col("typical_move"), min_tolerance), max_tolerance
    )
    abs_jump = F.abs("jump")
    candidates = (
        rint(exp(abs_jump) * denominator) / denominator for denominator in (1, 2)
    )
    matched_ratio = coalesce(
        *(when(F.abs(abs_jump - ln(ratio)) <= tolerance, ratio) for ratio in candidates)
    )
    return when(col("jump") > 0, matched_ratio).otherwise(1 / matched_ratio)


def _is_split_candidate() -> Column:
    """Check for a large unadjusted jump that is consistent with the open and neighbouring closes, where available."""
    return expr(f"""NOT already_adjusted
            AND abs(jump) >= {MIN_LOG_JUMP}D
            AND greatest(
                abs(jump_from_earlier - jump), abs(jump_to_later - jump), abs(lasting_jump - jump),
                abs(ln(open_price) - level)
            ) < abs(jump) / 2""")
