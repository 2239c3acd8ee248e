"""Compare sketch- and sample-based estimates with exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from moodstream.operators import audience, audits, dashboard, evaluation
from moodstream.plans.audience import approx_active_accounts
from moodstream.plans.audience_sql import EXACT_ACTIVE_ACCOUNTS
from moodstream.plans.audits import approx_arrival_lag
from moodstream.plans.audits_sql import ARRIVAL_LAGS
from moodstream.plans.live import stream_frequent_words
from moodstream.plans.scoring import sampled_sentiment_estimate
from moodstream.plans.scoring_sql import EXACT_DAILY_SENTIMENT
from moodstream.schemas import MESSAGE, POINT
from tests.building import at, make_df, make_message, point, write_table
from tests.comparing import collect_sorted_rows, sql_rows


@pytest.fixture
def dice():
    return random.Random(11)


@pytest.fixture(
    params=["awkward", pytest.param("recorded", marks=pytest.mark.recorded)]
)
def folder(request, awkward):
    return str(
        awkward
        if request.param == "awkward"
        else request.getfixturevalue("recordings") / "sf0.1"
    )


def assert_near_rank(value, values, quantile, tolerance):
    sorted_values = sorted(values)
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    max_rank_error = 1 + tolerance * len(sorted_values)
    assert (
        min_rank <= max_rank
        and min_rank - max_rank_error
        <= quantile * len(sorted_values)
        <= max_rank + max_rank_error
    )


def test_polarity_percentiles_are_observed_values_within_rank_tolerance(spark, dice):
    scores_by_hour = {
        at(0): [dice.choice([0.0, dice.gauss(0, 1)]) for _ in range(9000)],
        at(hours=1): [0.5],
    }
    rows = [
        point(0, hour, score)
        for hour, scores in scores_by_hour.items()
        for score in [*scores, None, math.nan, math.inf]
    ]
    actual = collect_sorted_rows(
        dashboard.polarity_band(
            make_df(spark, POINT, [*rows, point(0, at(hours=2), None)]).repartition(6)
        )
    )
    assert [(hour, post_count) for hour, post_count, *_ in actual] == [
        (hour, len(scores)) for hour, scores in scores_by_hour.items()
    ]
    for hour, _, *percentiles in actual:
        for quantile, value in zip((0.1, 0.5, 0.9), percentiles):
            assert_near_rank(value, scores_by_hour[hour], quantile, 0.01)


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, dice):
    lags = [int(dice.paretovariate(0.8) * 100) - 150 for _ in range(6000)]
    payloads = [{"created_at": at(milliseconds=-lag).isoformat()} for lag in lags]
    rows = [
        make_message(0, value)
        for value in [*payloads, None, [], {}, {"created_at": "junk"}]
    ]
    ((_, count, min_lag, max_lag, *percentiles),) = collect_sorted_rows(
        audits.arrival_lag_percentiles(make_df(spark, MESSAGE, rows).repartition(6))
    )
    assert (count, min_lag, max_lag) == (len(lags), min(lags), max(lags))
    for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
        assert_near_rank(value, lags, quantile, 0.002)


def test_account_sketches_merge_across_hours_and_duplicate_deliveries(spark, dice):
    authors = (dice.choice(["bot", str(dice.randrange(40_000))]) for _ in range(60_000))
    posts = [
        *((at(hours=dice.choice([0, 1, 30])), did) for did in authors),
        (at(hours=2), "alone"),
    ]
    authors_by_period = defaultdict(list)
    for hour, did in posts:
        for period in (("hour", hour), ("day", hour.replace(hour=0)), ("all", None)):
            authors_by_period[period].append(did)
    deliveries_df = make_df(
        spark, "feed_time TIMESTAMP, did STRING", [*posts, (at(0), None)]
    )
    sketches_df = audience.hourly_account_sketches(deliveries_df)
    actual = collect_sorted_rows(
        audience.active_accounts(sketches_df.union(sketches_df))
    )
    assert len(actual) == len(authors_by_period)
    for grain, start, delivery_count, account_count in actual:
        assert delivery_count == 2 * len(authors_by_period[grain, start])
        assert account_count == pytest.approx(
            len(set(authors_by_period[grain, start])), rel=0.03
        )


def test_frequent_words_meet_error_bounds_when_vocabulary_exceeds_sketch_capacity(
    spark, tmp_path, dice
):
    def generate_word():
        return (
            f"w{int(dice.paretovariate(0.4))}"
            if dice.random() < 0.6
            else f"rare{dice.randrange(10**6)}"
        )

    words_by_time = {
        at(10 * i): [generate_word() for _ in range(20)] for i in range(6000)
    }
    rows = [
        point(0, time, text=" ".join(words).upper())
        for time, words in words_by_time.items()
    ]
    write_table(tmp_path / "post_points.parquet", POINT, [*rows, point(0, text=None)])
    actual = collect_sorted_rows(stream_frequent_words(spark, str(tmp_path), batches=3))
    for day in {time.date() for time in words_by_time}:
        exact = Counter(
            word
            for time, words in words_by_time.items()
            if time.date() == day
            for word in words
        )
        estimates = {
            word: count
            for load_date, word, count, total in actual
            if (load_date, total) == (day, exact.total())
        }
        assert estimates.keys() >= {
            word
            for word, count in exact.most_common(200)
            if count >= 0.005 * exact.total()
        }
        assert all(exact[word] >= 0.003 * exact.total() for word in estimates)
        assert all(
            abs(count - exact[word]) <= 0.001 * exact.total()
            for word, count in estimates.items()
        )


def test_sample_has_expected_size_and_accuracy_regardless_of_row_order(
    spark, scorer, dice
):
    busy_day_rows = [point(i, text="bad" if i < 2000 else "good") for i in range(8000)]
    quiet_day_rows = [
        point(9000, at(days=1), text="terrible"),
        point(9001, at(days=1), text=None),
    ]
    estimates = collect_sorted_rows(
        evaluation.sampled_daily_sentiment(
            make_df(spark, POINT, busy_day_rows + quiet_day_rows), scorer
        )
    )
    assert [row[1:] for row in estimates] == [
        (8000, 1000, pytest.approx(0.3, abs=0.08), pytest.approx(0.25, abs=0.08)),
        (2, 2, pytest.approx(-0.45), 0.5),
    ]
    shuffled_df = make_df(
        spark, POINT, dice.sample(busy_day_rows + quiet_day_rows, 8002)
    ).repartition(5)
    assert (
        collect_sorted_rows(
            evaluation.sampled_daily_sentiment(shuffled_df, scorer, oversampling=0.5)
        )
        == estimates
    )


def test_arrival_lag_report_approximates_exact_percentiles(spark, folder):
    lags_by_partition = defaultdict(list)
    for partition, lag in sql_rows(ARRIVAL_LAGS, folder):
        lags_by_partition[partition].append(lag)
    actual = collect_sorted_rows(approx_arrival_lag(spark, folder))
    assert {row[:4] for row in actual} == {
        (key, len(lags), min(lags), max(lags))
        for key, lags in lags_by_partition.items()
    }
    for partition, _, _, _, *percentiles in actual:
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            assert_near_rank(value, lags_by_partition[partition], quantile, 0.002)


def test_active_accounts_report_approximates_exact_counts(spark, folder):
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_rows(approx_active_accounts(spark, folder))
    }
    exact = {row[:3]: row[3] for row in sql_rows(EXACT_ACTIVE_ACCOUNTS, folder)}
    assert estimates == pytest.approx(exact, rel=0.03)


def test_sampled_sentiment_report_approximates_population_means(spark, folder):
    exact = sql_rows(EXACT_DAILY_SENTIMENT, folder)
    estimates = {
        row[:3]: list(row[3:])
        for row in collect_sorted_rows(sampled_sentiment_estimate(spark, folder))
    }
    assert estimates == {
        (day, post_count, min(post_count, 1000)): pytest.approx(
            means, abs=0.08 if post_count > 1000 else 1e-6
        )
        for day, post_count, *means in exact
    }
