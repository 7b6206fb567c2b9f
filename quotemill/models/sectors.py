"""Sector classification from daily returns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, stddev_pop, when

from quotemill.models.vectors import MIN_VECTOR_RETURNS, MAX_VALID_RETURN
from quotemill.operators.dimensions import with_symbol_attributes
from quotemill.operators.groups import with_running_total
from quotemill.operators.series import flatten_arrays, pack_series
from quotemill.session import materialize

TEST_EVERY = 5

_BLOCK_ROWS = 1_024


def classify_sectors(
    returns: DataFrame, symbols: DataFrame, min_returns: int = MIN_VECTOR_RETURNS
) -> DataFrame:
    """Predict each ticker's sector from its market-adjusted returns with a nearest-centroid classifier.

    A sector's centroid has one value per day, so training is a single aggregation and no pairwise comparison of
    tickers is needed. Every fifth labelled ticker is held out for testing, and its ``sector`` does not affect any
    prediction.
    """
    valid_return = when(F.abs("daily_return") <= MAX_VALID_RETURN, col("daily_return"))
    series = pack_series(
        returns.filter("daily_return IS NOT NULL").withColumn("usable", valid_return),
        ["usable"],
        mean=avg("usable"),
        deviation=stddev_pop("usable"),
    )
    series = materialize(series.filter(F.size("usable") >= min_returns))
    folds = materialize(
        _assign_folds(
            with_symbol_attributes(series.select("ticker"), symbols, "sector")
        )
    )
    train = folds.filter("fold = 'train'").select("ticker", "sector")
    centroids = _compute_centroids(
        _standardize_returns(series.join(train, "ticker", "left"))
    )
    best_sectors = _find_best_sectors(series, centroids)
    most_common_sector = (
        train.groupBy("sector")
        .count()
        .agg(expr("max(struct(count, sector)).sector"))
        .scalar()
    )
    return folds.join(best_sectors, "ticker", "left").select(
        "ticker",
        "sector",
        "fold",
        coalesce("best_fit", most_common_sector).alias("predicted_sector"),
    )


def _find_best_sectors(series: DataFrame, centroids: DataFrame) -> DataFrame:
    """Find each ticker's ``best_fit`` sector by block matrix multiplication of packed series and centroids."""

    def score_block(tickers: pa.Table, sectors: pa.Table) -> pa.Table:
        names, row_idx = np.unique(sectors["sector"].to_numpy(), return_inverse=True)
        (returns, lengths), (dates, _) = (
            flatten_arrays(tickers[name]) for name in ("usable", "full_date")
        )
        days, col_idx = np.unique(
            np.append(sectors["full_date"].to_numpy(), dates), return_inverse=True
        )
        z_scores = np.full((len(tickers), len(days)), np.nan)
        centers = np.zeros((len(names), len(days)))
        market = np.zeros(len(days))
        ticker_idx = np.repeat(np.arange(len(tickers)), lengths)
        centers[row_idx, col_idx[: len(row_idx)]], market[col_idx[: len(row_idx)]] = (
            sectors["lean"],
            sectors["market"],
        )
        mean, stddev = (
            tickers[name].to_numpy()[ticker_idx] for name in ("mean", "deviation")
        )
        z_scores[ticker_idx, col_idx[len(row_idx) :]] = (returns - mean) / stddev

        products = np.nan_to_num(z_scores - market) @ centers.T
        norms = np.sqrt(~np.isnan(z_scores) @ centers.T**2)
        i, j = np.nonzero(norms)
        scores = products[i, j] / norms[i, j]
        return pa.table(
            {
                "ticker": tickers["ticker"].take(i),
                "sector": pa.array(names[j], "str"),
                "fit": scores,
            }
        )

    def group_by_block(df: DataFrame, key: str, axis: str, other: str) -> GroupedData:
        blocks = (
            f"pmod(hash({key}), {counts[axis]}) AS {axis}",
            f"explode(sequence(0, {counts[other] - 1})) AS {other}",
        )
        return df.selectExpr("*", *blocks).groupBy(*counts)

    centroids = materialize(centroids)
    sizes = {
        "ticker_block": series.count(),
        "sector_block": centroids.select("sector").distinct().count(),
    }
    counts = {name: size // _BLOCK_ROWS + 1 for name, size in sizes.items()}
    return (
        group_by_block(
            series.filter("deviation > 0"), "ticker", "ticker_block", "sector_block"
        )
        .cogroup(group_by_block(centroids, "sector", "sector_block", "ticker_block"))
        .applyInArrow(score_block, "ticker string, sector string, fit double")
        .groupBy("ticker")
        .agg(expr("max(struct(fit, sector)).sector AS best_fit"))
    )


def _standardize_returns(series: DataFrame) -> DataFrame:
    """Explode packed series into one row per valid return, with its per-ticker z-score as ``move``."""
    exploded = series.selectExpr(
        "* EXCEPT (full_date, usable)", "inline(arrays_zip(full_date, usable))"
    )
    return exploded.withColumn(
        "move", expr("try_divide(usable - mean, deviation)")
    ).filter("move IS NOT NULL")


def _assign_folds(tickers: DataFrame) -> DataFrame:
    numbered = with_running_total(
        tickers.selectExpr("*", "sector IS NOT NULL AS labelled", "1 AS one"),
        ["labelled"],
        ["ticker"],
        "one",
    )
    return numbered.selectExpr(
        "ticker",
        "sector",
        f"""CASE WHEN NOT labelled THEN 'unlabelled'
                 WHEN (total_before + 1) % {TEST_EVERY} = 0 THEN 'test'
                 ELSE 'train' END AS fold""",
    )


def _compute_centroids(z_scores: DataFrame) -> DataFrame:
    """Compute the daily mean z-score (``market``) and each labelled sector's mean excess over it (``lean``)."""
    date_window = Window.partitionBy("full_date")
    return (
        z_scores.groupBy("full_date", "sector")
        .agg(F.sum("move").alias("total"), count("*").alias("tickers"))
        .withColumn(
            "market",
            F.sum("total").over(date_window) / F.sum("tickers").over(date_window),
        )
        .filter("sector IS NOT NULL")
        .selectExpr("full_date", "sector", "market", "total / tickers - market AS lean")
    )
