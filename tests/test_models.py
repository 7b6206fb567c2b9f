"""Test models and approximations against brute-force references, known results and held-out data."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from functools import cache
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.models.factors import principal_factors
from quotemill.models.pairs import member_correlations
from quotemill.models.peers import nearest_peers
from quotemill.models.regressions import fit_huber_regression, macro_betas
from quotemill.models.risk_groups import risk_groups
from quotemill.models.sectors import classify_sectors
from quotemill.models.vectors import build_return_vectors
from quotemill.models.volatility import forecast_volatility
from quotemill.plans import models, prices, quality
from quotemill.plans.sql import statement
from quotemill.schemas import RAW_DAILY_PRICE, RAW_UNIVERSE
from quotemill.session import create_small_dataframe
from quotemill.settings import DateRange
from tests.building import (
    bar,
    write_input_folder,
    make_series_dataframe,
    read_stored_rows,
    weekdays,
)
from tests.comparing import as_tuples, assert_same_rows, run_sql

YEAR_2020 = DateRange(date(2020, 1, 1), date(2020, 12, 31))
SCORE_COLUMNS = ["volatility_score", "return_score", "drawdown_score"]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    """Write an input folder with a few normal price series and one for each degenerate case."""
    closes = {f"T{seed}": list(walk(140, seed)) for seed in range(3)}
    closes |= {
        "TWIN": closes["T0"],
        "DIRTY": [*walk(60, 7), None, 0.0, -3.0, math.nan, 1e4, math.inf, *walk(74, 8)],
        "FLAT": [5.0] * 140,
        "NULLS": [None] * 140,
        "SINGLE": [1.0],
        "FIFTEEN": list(walk(15)),
    }
    rows = [
        bar(ticker, day, close)
        for ticker in closes
        for day, close in zip(weekdays(140), closes[ticker])
    ]
    rows += [
        *rows[:50],
        bar(" t1\t", date(2020, 1, 4), 99.0, hours=-0.5),
        bar(None, date(2020, 1, 2), 1.0),
    ]
    rows += [bar("", date(2020, 1, 2), 1.0), bar("T2", None, 1.0)]
    roster = [
        dict(ticker=ticker, sector="Tech" if ticker.startswith("T") else None)
        for ticker in [*closes, "t1"]
    ]
    return write_input_folder(
        tmp_path_factory.mktemp("series"), raw_daily_price=rows, raw_universe=roster
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@cache
def daily_rows(folder: str) -> pd.DataFrame:
    return (
        run_sql(folder, statement("daily_returns"))
        .to_pandas()
        .sort_values(["ticker", "full_date"])
    )


def load_normalized_returns(folder: str) -> pd.DataFrame:
    valid_returns = daily_rows(folder).query("abs(daily_return) <= 0.5")
    by_ticker = valid_returns.pivot(
        index="ticker", columns="full_date", values="daily_return"
    )
    return normalize_rows(
        by_ticker[(by_ticker.count(axis=1) >= 120) & (by_ticker.nunique(axis=1) > 1)]
    )


def normalize_rows(returns: pd.DataFrame) -> pd.DataFrame:
    centered = returns.sub(returns.mean(axis=1), axis=0).fillna(0)
    return centered.div(np.linalg.norm(centered, axis=1), axis=0)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def generate_sector_returns(
    tickers: int, sectors: int, days: int = 200
) -> dict[str, np.ndarray]:
    """Generate returns as market factor + sector factor + noise, with ticker ``i`` in sector ``i % sectors``."""
    rng = np.random.default_rng(1)
    market = rng.normal(0, 0.01, days)
    factors = rng.normal(0, 0.01, (sectors, days))
    return {
        f"T{i:04d}": market + factors[i % sectors] + rng.normal(0, 0.01, days)
        for i in range(tickers)
    }


def test_rsi_matches_reference(spark, folder):
    daily = daily_rows(folder)
    expected = []
    for ticker, rows in daily.dropna(subset="price").groupby("ticker"):
        changes = [current - previous for previous, current in pairwise(rows.price)]
        gain = sum(max(x, 0) for x in changes[:14]) / 14
        loss = sum(max(-x, 0) for x in changes[:14]) / 14
        for i, day in enumerate(rows.full_date):
            if i > 14:
                gain = (13 * gain + max(changes[i - 1], 0)) / 14
                loss = (13 * loss + max(-changes[i - 1], 0)) / 14
            expected.append(
                (
                    ticker,
                    day,
                    (
                        None
                        if i < 14
                        else 100 * gain / (gain + loss) if gain + loss else 50.0
                    ),
                )
            )
    assert_same_rows(prices.rsi_14(spark, folder), expected)


def test_macd_matches_reference(spark, folder):
    daily = daily_rows(folder)
    expected = []
    for _, rows in daily.dropna(subset="price").groupby("ticker"):
        fast, slow = (
            rows.price.ewm(span=span, adjust=False).mean() for span in (12, 26)
        )
        signal = (fast - slow).ewm(span=9, adjust=False).mean()
        expected += zip(
            rows.ticker,
            rows.full_date,
            fast,
            slow,
            fast - slow,
            signal,
            fast - slow - signal,
        )
    assert_same_rows(prices.macd_signal(spark, folder), expected, absolute=1e-8)


def test_approx_return_quantiles_are_within_rank_tolerance(spark, folder):
    daily = daily_rows(folder)
    groups = {}
    for row in (
        daily.dropna(subset="daily_return").sort_values("daily_return").itertuples()
    ):
        groups.setdefault((row.sector, row.full_date.year), []).append(row.daily_return)
    result = as_tuples(prices.approx_value_at_risk(spark, folder))
    assert_same_rows(
        [row[:3] for row in result],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for sector, year, count, *estimates in result:
        for quantile, estimate in zip((0.01, 0.05, 0.5, 0.95, 0.99), estimates):
            first = bisect_left(groups[sector, year], estimate) + 1
            last = bisect_right(groups[sector, year], estimate)
            assert (
                first <= last
                and first - (0.001 * count + 1)
                <= quantile * count
                <= last + 0.001 * count + 1
            )


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    exact = run_sql(
        folder,
        f"""SELECT source, period, count(*), count(DISTINCT ticker), count(DISTINCT (ticker, full_date))
            FROM (SELECT *, unnest([strftime(collected_day, '%Y-%m'), 'all']) AS period
                  FROM ({statement("normalized_bars")}) WHERE ticker <> '' AND full_date IS NOT NULL)
            GROUP BY ALL""",
    )
    estimated = sorted(as_tuples(quality.approx_symbol_coverage(spark, folder)))
    for actual, expected in zip(estimated, sorted(as_tuples(exact)), strict=True):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=0.05, abs=2
        )


def test_finds_hot_symbols_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path, many_partitions
):
    symbols = ["hot "] * 10_000 + ["HOT"] * 10_000 + ["EDGE"] * 600 + ["COLD"] * 299
    symbols += [f"S{i}" for i in range(39_101)]
    shuffled = np.random.default_rng(1).permutation(
        np.array([*symbols, "", " ", None], dtype=object)
    )
    folder = write_input_folder(
        tmp_path, raw_daily_price=[{"symbol": symbol} for symbol in shuffled]
    )
    result = as_tuples(quality.approx_hot_symbols(spark, folder))
    assert {symbol: count for symbol, count, _ in result} == pytest.approx(
        {"HOT": 20_000, "EDGE": 600}, abs=300
    )
    assert {total for *_, total in result} == {60_000}


def test_blocked_correlation_emits_each_pair_once_including_constant_series(spark):
    series = generate_sector_returns(tickers=14, sectors=3, days=150)
    series["T0001"][:80] = np.nan
    series["T0002"][70:] = np.nan
    series["FLAT"] = np.full(150, 0.013)
    series["HALTED"] = np.concatenate([np.linspace(-0.3, 9, 80), np.full(70, 0.001)])
    indices = {"BIG": sorted(series), "SMALL": ["T0000", "T0003", "UNPRICED"]}
    memberships = [(name, ticker) for name in indices for ticker in indices[name]]
    members_df = create_small_dataframe(
        spark, memberships, "index_source string, ticker string"
    )

    expected = []
    for a, b in combinations(sorted(series), 2):
        pair = np.array([series[a], series[b]])[:, ~np.isnan(series[a] + series[b])]
        if pair.shape[1] >= 60:
            shared_index_count = sum(
                a in tickers and b in tickers for tickers in indices.values()
            )
            correlation = (
                np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else None
            )
            expected.append((a, b, shared_index_count, pair.shape[1], correlation))
    returns_df = make_series_dataframe(spark, "daily_return", series)
    assert_same_rows(
        member_correlations(returns_df, members_df, YEAR_2020, block_tickers=4),
        expected,
    )


def assert_peers_near_optimal(actual: pd.DataFrame, unit_vectors: pd.DataFrame) -> None:
    similarity = unit_vectors @ unit_vectors.T
    peer_count = min(5, len(unit_vectors) - 1)
    assert set(actual.ticker) == set(unit_vectors.index)
    for ticker, peers in actual.sort_values("place").groupby("ticker"):
        assert (
            list(peers.place) == list(range(1, peer_count + 1))
            and len(set(peers.peer) - {ticker}) == peer_count
        )
        assert peers.similarity.is_monotonic_decreasing
        assert np.allclose(
            peers.similarity, similarity.loc[ticker, peers.peer], atol=1e-12
        )
    optimal_total = np.sort(similarity - 3 * np.eye(len(unit_vectors)), axis=1)[
        :, -peer_count:
    ].sum()
    assert actual.similarity.sum() >= optimal_total - 0.1 * abs(optimal_total)


def test_approx_peers_are_near_optimal(spark, folder):
    unit_vectors = load_normalized_returns(folder)
    assert_peers_near_optimal(
        to_pandas(models.approx_correlated_peers(spark, folder)), unit_vectors
    )


def test_lsh_finds_peers_when_a_third_of_series_are_duplicates(spark):
    series = generate_sector_returns(tickers=400, sectors=20, days=130)
    series |= {f"COPY{i}": series["T0000"] for i in range(200)}
    vectors = build_return_vectors(make_series_dataframe(spark, "daily_return", series))
    actual = to_pandas(nearest_peers(vectors, YEAR_2020, bucket_tickers=32))
    assert_peers_near_optimal(actual, normalize_rows(pd.DataFrame(series).T))


def test_principal_factors_match_svd(spark, folder):
    unit_vectors = load_normalized_returns(folder)
    left_vectors, singular_values, _ = np.linalg.svd(unit_vectors, full_matrices=False)
    loadings = left_vectors * singular_values * np.sign(left_vectors.sum(axis=0))
    expected = [
        (
            ticker,
            factor + 1,
            loadings[i, factor],
            singular_values[factor] ** 2 / len(unit_vectors),
        )
        for i, ticker in enumerate(unit_vectors.index)
        for factor in range(3)
    ]
    assert_same_rows(
        models.return_principal_factors(spark, folder), expected, absolute=1e-8
    )


def test_perfectly_correlated_tickers_have_a_single_factor(spark):
    returns = np.sin(np.arange(130)) / 50
    series = {
        "AAA": returns,
        "BBB": 2 * returns,
        "CCC": -returns,
        "FLAT": 0 * returns,
        "SHORT": returns[:119],
    }
    factors_df = principal_factors(
        build_return_vectors(make_series_dataframe(spark, "daily_return", series)),
        YEAR_2020,
    )
    assert_same_rows(
        factors_df, [("AAA", 1, 1.0, 1.0), ("BBB", 1, 1.0, 1.0), ("CCC", 1, -1.0, 1.0)]
    )


def assert_minimizes_huber_loss(x, y, alpha, beta, loss) -> None:
    """Check the reported loss and that its gradient is zero, which implies a minimum as it is convex and smooth."""
    residuals = y - alpha - beta * x
    assert loss == pytest.approx(
        np.where(
            abs(residuals) <= 0.02, residuals**2 / 2, 0.02 * (abs(residuals) - 0.01)
        ).sum()
    )
    clipped_residuals = np.clip(residuals, -0.02, 0.02)
    assert (
        abs(clipped_residuals.sum()) < 1e-5
        and abs(clipped_residuals @ (x - x.mean()) / x.std()) < 1e-5
    )


def test_robust_beta_minimizes_huber_loss(spark, folder):
    daily = daily_rows(folder)
    returns = daily.dropna(subset="daily_return")
    returns = returns.assign(
        market=returns.groupby("full_date").daily_return.transform("median")
    )
    series = {
        ticker: rows
        for ticker, rows in returns.groupby("ticker")
        if len(rows) >= 60 and rows.market.nunique() > 1
    }
    fits = as_tuples(models.robust_beta(spark, folder))
    assert_same_rows(
        [fit[:2] for fit in fits],
        [(ticker, len(rows)) for ticker, rows in series.items()],
    )
    for ticker, _, *estimates in fits:
        assert_minimizes_huber_loss(
            series[ticker].market.to_numpy(),
            series[ticker].daily_return.to_numpy(),
            *estimates,
        )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    noise=st.sampled_from([0, 1e-4, 0.02, 0.5, 5]),
    days=st.integers(60, 400),
)
def test_huber_fit_converges_across_noise_levels(seed, noise, days):
    rng = np.random.default_rng(seed)
    x = 0.01 * rng.standard_t(2, days)
    y = 0.001 + 1.3 * x + noise * rng.standard_cauchy(days).clip(-100, 100)
    assert_minimizes_huber_loss(x, y, *fit_huber_regression(x, y, 0.02))


def test_huber_fit_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr("quotemill.models.regressions._MAX_STEPS", 1)
    with pytest.raises(ArithmeticError):
        fit_huber_regression(*np.random.default_rng(1).normal(0, 1, (2, 100)), 0.02)


def test_macro_factor_model_matches_least_squares(spark, sample_dir):
    daily = daily_rows(sample_dir)
    filled = run_sql(sample_dir, statement("indicator_forward_fill")).to_pandas()
    levels = filled.pivot(
        index="full_date", columns="indicator_code", values="value_with_weekends"
    )
    market = daily.groupby("full_date").daily_return.mean()
    inflation = levels.CONSPRICE / levels.CONSPRICE.shift() - 1
    factors = pd.DataFrame(
        {
            "one": 1.0,
            "mean": market,
            "rate": levels.POLRATE.diff(),
            "inflation": inflation,
        }
    ).dropna()
    expected = []
    for ticker, rows in (
        daily.dropna(subset="daily_return")
        .join(factors, "full_date", "inner")
        .groupby("ticker")
    ):
        if len(rows) >= 250:
            y = rows.daily_return.to_numpy()
            coefficients, rss, rank, _ = np.linalg.lstsq(
                rows[factors.columns], y, rcond=None
            )
            fit = (
                [*coefficients, 1 - rss[0] / (len(y) * y.var()) if np.ptp(y) else None]
                if rank == 4
                else [None] * 5
            )
            expected.append((ticker, len(y), *fit))
    assert_same_rows(
        models.macro_factor_model(spark, sample_dir), expected, absolute=1e-9
    )


@pytest.mark.parametrize(
    "later_rate", [5.33, 5.58], ids=["rate never moves", "rate moves only with prices"]
)
def test_rank_deficient_macro_fit_is_null(spark, later_rate):
    levels = [
        (code, day, before if i < 100 else after)
        for code, before, after in [
            ("POLRATE", 5.33, later_rate),
            ("CONSPRICE", 100.0, 100.7),
        ]
        for i, day in enumerate(weekdays(260))
    ]
    returns_df = make_series_dataframe(
        spark, "daily_return", generate_sector_returns(tickers=2, sectors=2, days=260)
    )
    fits_df = macro_betas(
        returns_df,
        create_small_dataframe(
            spark, levels, "indicator_code string, full_date date, level double"
        ),
    )
    assert_same_rows(
        fits_df, [(ticker, 259, *[None] * 5) for ticker in ("T0000", "T0001")]
    )


@pytest.mark.parametrize("iterations", [20, 0])
def test_risk_clusters_converge_regardless_of_initial_iterations(
    spark, sample_dir, monkeypatch, iterations
):
    monkeypatch.setattr("quotemill.models.risk_groups._FIRST_ITERATIONS", iterations)
    risk = (
        run_sql(sample_dir, statement("mart_risk"))
        .to_pandas()
        .set_index("ticker")
        .iloc[:, -3:]
        .dropna()
    )
    clusters = to_pandas(models.risk_profile_clusters(spark, sample_dir)).set_index(
        "ticker"
    )
    assert_same_rows(
        clusters[SCORE_COLUMNS].itertuples(),
        ((risk.rank(method="min") - 1) / len(risk)).itertuples(),
    )
    assert set(clusters.cluster) == set(range(5))
    points = clusters[SCORE_COLUMNS].to_numpy()
    distances = np.linalg.norm(
        points[:, None] - clusters.groupby("cluster")[SCORE_COLUMNS].mean().to_numpy(),
        axis=2,
    )
    assert np.allclose(
        clusters.distance, distances[np.arange(len(points)), clusters.cluster]
    )
    assert (clusters.distance <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (clusters.distance**2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_few_distinct_risk_profiles_each_get_their_own_cluster(spark):
    rows = [(f"T{i}", 0.1 * (i % 3), 0.2, -0.3) for i in range(12)] + [
        ("NONE", None, 0.1, 0.0)
    ]
    schema = "ticker string, annualized_volatility double, annualized_return double, max_drawdown double"
    clusters = to_pandas(risk_groups(create_small_dataframe(spark, rows, schema)))
    assert clusters.groupby(["cluster", "volatility_score"]).size().tolist() == [
        4,
        4,
        4,
    ]
    assert clusters.cluster.nunique() == 3 and np.allclose(clusters.distance, 0)


def test_sector_folds_and_accuracy(spark, sample_dir):
    daily = daily_rows(sample_dir)
    tickers = daily.groupby("ticker").agg(
        sector=("sector", "first"), returns=("daily_return", "count")
    )
    tickers = tickers[tickers.returns >= 120]
    folds = np.where(tickers.sector.notna().cumsum() % 5 == 0, "test", "train")
    result = to_pandas(models.sector_classifier(spark, sample_dir))
    assert_same_rows(
        result[["ticker", "sector", "fold"]].itertuples(index=False),
        zip(
            tickers.index,
            tickers.sector,
            np.where(tickers.sector.isna(), "unlabelled", folds),
        ),
    )
    assert set(result.predicted_sector) <= set(result[result.fold == "train"].sector)
    held_out = result[result.fold == "test"]
    if len(held_out) >= 50:
        majority_baseline = held_out.sector.value_counts(normalize=True).max()
        assert (held_out.sector == held_out.predicted_sector).mean() >= min(
            majority_baseline + 0.2, 0.9
        )


def test_sector_classifier_does_not_train_on_held_out_labels(spark):
    series = generate_sector_returns(tickers=60, sectors=4)
    true_sectors = {ticker: f"S{i % 4}" for i, ticker in enumerate(series)}
    labels = {
        ticker: "WRONG" if i % 5 == 4 else true_sectors[ticker]
        for i, ticker in enumerate(series)
    }
    series |= {"UNLABELLED": series["T0002"], "UNMOVED": np.zeros(200)}
    symbols_df = create_small_dataframe(
        spark,
        [(ticker, labels.get(ticker)) for ticker in series],
        "ticker string, sector string",
    )
    result_df = classify_sectors(
        make_series_dataframe(spark, "daily_return", series), symbols_df
    )
    predicted = dict(as_tuples(result_df.select("ticker", "predicted_sector")))
    assert predicted.pop("UNMOVED") in true_sectors.values()
    assert predicted == {**true_sectors, "UNLABELLED": "S2"}


def test_volatility_forecast_beats_trailing_month_baseline(spark, sample_dir):
    daily = daily_rows(sample_dir)
    expected = []
    for ticker, rows in daily[daily.daily_return.abs() <= 0.5].groupby("ticker"):
        days = list(rows.full_date)
        scaled_returns = rows.daily_return.to_numpy() * 252**0.5
        for i in range(62, len(days) - 21):
            if days[i].year >= 2023 and days[i].replace(day=1) != days[i + 1].replace(
                day=1
            ):
                trailing = scaled_returns[i - 20 : i + 1]
                forward = scaled_returns[i + 1 : i + 22]
                expected.append(
                    (ticker, days[i], trailing.std(ddof=1), forward.std(ddof=1))
                )
    result = to_pandas(models.volatility_forecast(spark, sample_dir))
    assert_same_rows(result.iloc[:, :4].itertuples(index=False), expected)
    assert result.predicted_volatility.between(0, 10).all()
    forecasts = result[["predicted_volatility", "trailing_volatility"]]
    mae = forecasts.sub(result.realized_volatility, axis=0).abs().mean()
    assert mae.predicted_volatility < mae.trailing_volatility


def test_forecast_has_no_lookahead_bias(spark):
    series = generate_sector_returns(tickers=12, sectors=2, days=360)
    shocked_series = {
        ticker: np.concatenate([values[:300], 5 * values[300:]])
        for ticker, values in series.items()
    }
    baseline_forecast, shocked_forecast = (
        forecast_volatility(
            make_series_dataframe(spark, "daily_return", returns), date(2021, 1, 1)
        )
        .where(f"full_date <= '{weekdays(300)[-1]}'")
        .drop("realized_volatility")
        .toArrow()
        for returns in (series, shocked_series)
    )
    assert baseline_forecast.num_rows == 12
    assert_same_rows(baseline_forecast, shocked_forecast)


def test_forecast_deviates_gradually_from_trailing_quarter_as_training_data_grows(
    spark,
):
    returns_df = make_series_dataframe(
        spark, "daily_return", generate_sector_returns(tickers=2, sectors=1, days=200)
    )
    forecasts = [
        forecast_volatility(returns_df, date(2020, month, 15))
        .where("month(full_date) = 8")
        .orderBy("ticker")
        .first()
        for month in (1, 5)
    ]
    untrained, barely_trained = (row.predicted_volatility for row in forecasts)
    end = weekdays(200).index(forecasts[0].full_date) + 1
    last_quarter = generate_sector_returns(tickers=2, sectors=1, days=200)["T0000"][
        end - 63 : end
    ]
    assert untrained == pytest.approx((252 * np.mean(last_quarter**2)) ** 0.5)
    assert 1e-6 < abs(barely_trained / untrained - 1) < 0.3


def walk(days: int, seed: int = 1) -> np.ndarray:
    return 100 * np.exp(np.random.default_rng(seed).normal(0, 0.015, days).cumsum())


def test_distinguishes_splits_from_bad_prices_and_crashes(spark, tmp_path):
    days, true_prices = weekdays(120), walk(120)
    day_index = np.arange(120)

    def make_unadjusted_prices(splits: dict[int, float]):
        return true_prices * np.prod(
            [np.where(day_index < i, ratio, 1) for i, ratio in splits.items()], axis=0
        )

    closes = {
        "TWICE": make_unadjusted_prices({30: 2, 80: 3}),
        "REVERSE": make_unadjusted_prices({50: 0.2}),
        "HALVES": make_unadjusted_prices({50: 1.5}),
        "FIVE_HALVES": make_unadjusted_prices({50: 2.5}),
        "LAST_DAY": make_unadjusted_prices({119: 2}),
        "ADJUSTED": make_unadjusted_prices({50: 4}),
        "ADJUSTED_LATER": make_unadjusted_prices({90: 2}),
        "TYPOS": true_prices
        * np.where(np.isin(day_index, [0, 20, 60, 61, 119]), 10, 1)
        * np.where(day_index == 40, -1, 1),
        "CRASH": make_unadjusted_prices({50: 2}),
    }
    has_adj_close = {"ADJUSTED": day_index >= 0, "ADJUSTED_LATER": day_index >= 60}
    rows = [
        bar(
            ticker,
            days[i],
            close,
            open=2 * close if (ticker, i) == ("CRASH", 50) else close,
            adj_close=(
                true_prices[i] if has_adj_close.get(ticker, day_index < 0)[i] else None
            ),
        )
        for ticker in closes
        for i, close in enumerate(closes[ticker])
    ]
    rows.append(bar("TWICE", days[29], None, hours=1))
    folder = write_input_folder(
        tmp_path,
        raw_daily_price=rows,
        raw_universe=[{"ticker": ticker} for ticker in closes],
    )

    adjusted = to_pandas(models.infer_split_adjustments(spark, folder)).sort_values(
        "full_date"
    )
    assert_same_rows(
        adjusted.dropna(subset="split_ratio")[
            ["ticker", "full_date", "split_ratio"]
        ].itertuples(index=False),
        [("TWICE", days[30], 2.0), ("TWICE", days[80], 3.0)]
        + [
            ("REVERSE", days[50], 0.2),
            ("HALVES", days[50], 1.5),
            ("FIVE_HALVES", days[50], 2.5),
        ],
    )
    assert_same_rows(
        adjusted[["ticker", "full_date", "unconfirmed_ratio"]]
        .dropna()
        .itertuples(index=False),
        [
            ("LAST_DAY", days[119], 2.0),
            ("TYPOS", days[1], 10.0),
            ("TYPOS", days[119], 0.1),
        ],
    )
    expected = {ticker: closes[ticker] for ticker in ("TYPOS", "CRASH", "LAST_DAY")}
    expected["TWICE"] = np.where(day_index == 29, np.nan, true_prices)
    for ticker, series in adjusted.groupby("ticker"):
        assert np.allclose(
            series.adjusted_price, expected.get(ticker, true_prices), equal_nan=True
        ), ticker

    risk = {
        row[0]: row[3:] for row in as_tuples(models.split_adjusted_risk(spark, folder))
    }
    assert (
        risk["REVERSE"]
        == risk["HALVES"]
        == risk["ADJUSTED_LATER"]
        == risk["ADJUSTED"]
        != risk["CRASH"]
    )


def test_series_without_splits_are_not_adjusted(spark, tmp_path):
    rng = np.random.default_rng(1)
    days = weekdays(40)
    rows = []
    for ticker_index in range(400):
        typo_index = rng.integers(40)
        has_adj_close = rng.random(40) < rng.choice([0, 0.1, 0.5, 0.9, 1])
        has_adj_close[(typo_index + rng.choice([-1, 0, 1])) % 40] = False
        for i, price in enumerate(walk(40, ticker_index)):
            adjusted = 0.95 * price if has_adj_close[i] else None
            rows.append(
                bar(
                    f"T{ticker_index}",
                    days[i],
                    price * (10 if i == typo_index else 1),
                    adj_close=adjusted,
                )
            )
    folder = write_input_folder(
        tmp_path,
        raw_daily_price=rows,
        raw_universe=[{"ticker": f"T{i}"} for i in range(400)],
    )
    adjusted = to_pandas(models.infer_split_adjustments(spark, folder))
    assert (
        len(adjusted) == len(rows) and (adjusted.adjusted_price == adjusted.price).all()
    )


def test_bad_bar_thresholds_are_learned_from_market_data(spark, tmp_path):
    def detect_anomalies(
        name: str, days: list[date], noise: np.ndarray
    ) -> pd.DataFrame:
        volumes = (1e6 * np.exp(noise)).astype(int)
        volumes[[100, 200]] = 3e7, 1e15
        rows = [
            bar("AAA", day, close, volume=volume)
            for day, close, volume in zip(days, walk(600), volumes.tolist())
        ]
        rows.append(rows[2] | {"date": date(2020, 1, 4)})
        folder = write_input_folder(
            tmp_path / name, raw_daily_price=rows, raw_universe=[{"ticker": "AAA"}]
        )
        return to_pandas(models.bad_bar_detector(spark, folder)).sort_values("rank")

    noise = np.random.default_rng(1).normal(0, 1, 600)
    low_noise_anomalies = detect_anomalies("calm", weekdays(600), 0.1 * noise)
    high_noise_anomalies = detect_anomalies(
        "wild", [date(2020, 1, 1) + timedelta(days=i) for i in range(600)], noise
    )
    assert list(low_noise_anomalies.reason) == [
        "volume_spike",
        "volume_spike",
        "weekend_date",
    ]
    assert list(high_noise_anomalies.reason) == ["volume_spike"]
    assert high_noise_anomalies.limit.iloc[0] > 5 * low_noise_anomalies.limit.iloc[0]


def test_detects_faults_injected_into_sample_bars_even_when_superseded(
    spark, sample_dir, tmp_path
):
    baseline = to_pandas(models.bad_bar_detector(spark, sample_dir))
    assert baseline.score.nunique() > 0.9 * len(baseline)
    listed_tickers = set(daily_rows(sample_dir).ticker)
    baseline_keys = set(zip(baseline.ticker, baseline.full_date))
    rows = read_stored_rows(sample_dir, RAW_DAILY_PRICE)
    valid_bars = {
        (row["symbol"], row["date"]): row
        for row in rows
        if row["symbol"] in listed_tickers
        and row["date"]
        and 0 < (row["low"] or 0) < (row["close"] or 0) < (row["high"] or 0)
    }
    sampled_keys = random.Random(1).sample(
        sorted(valid_bars.keys() - baseline_keys), 120
    )
    for i, row in enumerate(valid_bars[key] for key in sampled_keys):
        # Inject corrupted copies. Every other copy is collected before the valid version, which supersedes it.
        faults = [
            {
                column: row[column] and 10 * row[column]
                for column in ("open", "high", "low", "close", "adj_close")
            },
            {"close": 1.5 * row["close"]},
            {"high": row["low"], "low": row["high"]},
        ]
        collected_at = row["collected_at"] + timedelta(hours=i % 2 - 0.5)
        rows.append(row | faults[i % 3] | {"collected_at": collected_at})
    folder = write_input_folder(
        tmp_path,
        raw_daily_price=rows,
        raw_universe=read_stored_rows(sample_dir, RAW_UNIVERSE),
    )
    newly_flagged = (
        set(
            as_tuples(
                models.bad_bar_detector(spark, folder).select("ticker", "full_date")
            )
        )
        - baseline_keys
    )
    assert len(newly_flagged.intersection(sampled_keys)) >= 0.95 * max(
        len(newly_flagged), len(sampled_keys)
    )


def test_flags_injected_bad_bars_but_not_splits(spark, tmp_path):
    days = weekdays(300)

    def make_ohlcv_bar(ticker, day, close):
        return bar(
            ticker,
            day,
            close,
            open=close * 0.995,
            high=close * 1.01,
            low=close * 0.985,
            volume=1000,
        )

    closes = {
        "AAA": walk(300),
        "SPLIT": walk(300, 2) * np.where(np.arange(300) < 150, 4, 1),
        "FLAT": np.full(300, 9.0),
    }
    rows = [
        make_ohlcv_bar(ticker, day, close)
        for ticker in closes
        for day, close in zip(days, closes[ticker])
    ]
    rounded_closes = zip(days, np.rint(500 * walk(300, 3)))
    rows += [
        make_ohlcv_bar("WON", day, close) | {"adj_close": round(0.97 * close)}
        for day, close in rounded_closes
    ]
    rows[10] = make_ohlcv_bar("AAA", days[10], closes["AAA"][10] * 10)
    rows[30] |= {"high": rows[30]["low"], "low": rows[30]["high"]}
    rows[50] |= {"volume": 1_000_000}
    rows[70] |= {"date": date(1970, 1, 1)}
    rows[90] |= {"date": date(2099, 12, 31)}
    rows[112] |= {"date": days[112] + timedelta(days=1)}
    rows += [
        rows[130] | {"close": rows[130]["close"] * 1.03},
        rows[150] | {"close": -1.0},
        rows[10],
        rows[170],
    ]
    folder = write_input_folder(
        tmp_path,
        raw_daily_price=rows,
        raw_universe=[{"ticker": ticker} for ticker in (*closes, "WON")],
    )

    anomalies = to_pandas(models.bad_bar_detector(spark, folder)).sort_values("rank")
    assert_same_rows(
        anomalies[["ticker", "full_date", "reason", "copies"]].itertuples(index=False),
        [
            ("AAA", days[10], "price_spike", 2),
            ("AAA", days[30], "high_below_low", 1),
            ("AAA", days[50], "volume_spike", 1),
            ("AAA", date(1970, 1, 1), "isolated_date", 1),
            ("AAA", date(2099, 12, 31), "future_date", 1),
            ("AAA", days[112] + timedelta(days=1), "weekend_date", 1),
            ("AAA", days[130], "outside_range", 1),
        ],
    )
    assert anomalies["rank"].iloc[0] == 1 and anomalies.score.is_monotonic_decreasing
