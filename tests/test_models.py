"""Evaluate the models on holdout periods and check for target leakage."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from inkmeter.models import recommendations
from inkmeter.models.article_revenue import article_revenue_model
from inkmeter.models.bots import bot_session_classifier
from inkmeter.models.clicks import ad_click_model
from inkmeter.models.forecast import daily_pageview_forecast
from inkmeter.models.prices import ad_price_regression
from inkmeter.models.recommendations import article_recommendations
from inkmeter.models.segments import reader_segments
from inkmeter.models.titles import (
    assign_topics,
    classify_titles,
    title_category_classifier,
    title_topic_roi,
)
from inkmeter.sources.tables import Tables
from tests.compare import assert_rows_equal, run_duckdb_query, collect_rows
from tests.madeup import make_event, post

CUTOFF = "TIMESTAMP '2025-10-21 11:00:00'"


def to_pandas(rows) -> pd.DataFrame:
    return pd.DataFrame(
        rows.fetchall() if hasattr(type(rows), "fetchall") else collect_rows(rows),
        columns=rows.columns,
    )


def to_tuples(pdf: pd.DataFrame) -> list[tuple]:
    return list(pdf.itertuples(index=False, name=None))


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


@pytest.fixture(params=["large_data", "medium_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def altered(medium_data, tmp_path):
    """Return a factory that writes the medium dataset's post metadata and events produced by a SQL query."""

    def write_dataset(sql: str) -> str:
        run_duckdb_query(
            medium_data, f"COPY ({sql}) TO '{tmp_path}/client_events.parquet'"
        )
        (tmp_path / "post_metadata.parquet").write_bytes(
            Path(medium_data, "post_metadata.parquet").read_bytes()
        )
        return str(tmp_path)

    return write_dataset


def assert_same_predictions(left, right, keys: list[str], prediction_col: str) -> None:
    left, right = (
        to_pandas(result).set_index(keys)[prediction_col].sort_index()
        for result in (left, right)
    )
    pd.testing.assert_series_equal(left, right, rtol=1e-6)


def test_bot_scores(spark, data_dir):
    actual = to_pandas(bot_session_classifier(spark, data_dir))
    sql = f"""SELECT property_name, session_id, count(*), bool_or(is_bot) FROM client_events
              WHERE session_id <> '' GROUP BY ALL HAVING min(timestamp) >= {CUTOFF}"""
    assert_rows_equal(
        to_tuples(actual.iloc[:, :4]), run_duckdb_query(data_dir, sql).fetchall()
    )
    assert actual.bot_score.between(0, 1).all()
    labelled = actual.dropna()
    if labelled.flagged.sum() >= 50:
        assert (
            compute_roc_auc(labelled.flagged.astype(bool), labelled.bot_score) >= 0.85
        )


def test_bot_scores_do_not_leak_holdout_labels(spark, medium_data, altered):
    is_holdout = (
        f"min(timestamp) OVER (PARTITION BY property_name, session_id) >= {CUTOFF}"
    )
    flipped_data = altered(
        f"SELECT * REPLACE (is_bot <> ({is_holdout}) AS is_bot) FROM client_events"
    )
    results = (
        bot_session_classifier(spark, data) for data in (medium_data, flipped_data)
    )
    assert_same_predictions(*results, ["property_name", "session_id"], "bot_score")


def test_click_probabilities(spark, data_dir):
    actual = to_pandas(ad_click_model(spark, data_dir))
    sql = f"""SELECT property_name, page_view_id, count(*) FILTER (type = 'ad_impression'), bool_or(type = 'ad_click')
              FROM client_events WHERE NOT is_bot AND page_view_id <> '' GROUP BY ALL
              HAVING min(timestamp) FILTER (type = 'ad_impression') >= {CUTOFF}"""
    assert_rows_equal(
        to_tuples(actual.iloc[:, :4]), run_duckdb_query(data_dir, sql).fetchall()
    )
    assert actual.click_probability.between(0, 1).all()
    if actual.clicked.sum() >= 500:
        assert compute_roc_auc(actual.clicked, actual.click_probability) >= 0.63
        assert actual.click_probability.sum() == pytest.approx(
            actual.clicked.sum(), rel=0.1
        )


def test_click_probabilities_do_not_leak_holdout_clicks(spark, medium_data, altered):
    first_ad_time = "min(timestamp) FILTER (type = 'ad_impression') OVER (PARTITION BY property_name, page_view_id)"
    no_holdout_clicks = altered(
        f"SELECT * FROM client_events QUALIFY (type = 'ad_click' AND {first_ad_time} >= {CUTOFF}) IS NOT TRUE"
    )
    results = (ad_click_model(spark, data) for data in (medium_data, no_holdout_clicks))
    assert_same_predictions(
        *results, ["property_name", "page_view_id"], "click_probability"
    )


def test_article_revenue(spark, data_dir):
    actual = to_pandas(article_revenue_model(spark, data_dir))
    sql = """SELECT property_name, wp_post_id, revenue_1d, revenue_7d - revenue_1d FROM ${article_lifetime_value}
             WHERE wp_publish_date::DATE BETWEEN '2025-10-20' AND '2025-10-27'"""
    assert_rows_equal(
        to_tuples(actual.iloc[:, :4]), run_duckdb_query(data_dir, sql).fetchall()
    )
    assert actual.predicted_revenue.between(0, np.inf, inclusive="left").all()
    if len(actual) >= 300:
        assert actual.predicted_revenue.rank().corr(actual.later_revenue.rank()) >= 0.3
        assert 0.6 <= actual.predicted_revenue.sum() / actual.later_revenue.sum() <= 1.6


def test_article_revenue_fits_small_training_sets(spark, small_data, make_data):
    assert (
        to_pandas(article_revenue_model(spark, small_data)).predicted_revenue.nunique()
        > 5
    )
    posts = [post(1), post(2, wp_publish_date=datetime(2025, 10, 22))]
    click_event = make_event("ad_click", datetime(2025, 10, 3), revenue=2.0)
    actual_df = article_revenue_model(
        spark, make_data(client_events=[click_event], post_metadata=posts)
    )
    assert actual_df.first().predicted_revenue == pytest.approx(2.0, rel=1e-3)


def test_article_revenue_does_not_leak_events_after_first_day(
    spark, medium_data, altered
):
    truncated_data = altered(
        """SELECT e.* FROM client_events e LEFT JOIN post_metadata p USING (property_name, wp_post_id)
           WHERE (wp_publish_date >= '2025-10-20' AND timestamp >= wp_publish_date + INTERVAL 1 DAY) IS NOT TRUE"""
    )
    results = (
        article_revenue_model(spark, data) for data in (medium_data, truncated_data)
    )
    assert_same_predictions(
        *results, ["property_name", "wp_post_id"], "predicted_revenue"
    )


@pytest.mark.parametrize("amounts", [[2.0] * 40, [0.0] * 39 + [80.0]])
def test_article_revenue_predicts_mean_for_identical_features(
    spark, make_data, amounts
):
    posts = [*map(post, range(1, 41)), post(99, wp_publish_date=datetime(2025, 10, 22))]
    events = [
        make_event("ad_click", datetime(2025, 10, 3), wp_post_id=n, revenue=x)
        for n, x in enumerate(amounts, 1)
    ]
    actual_df = article_revenue_model(
        spark, make_data(client_events=events, post_metadata=posts)
    )
    assert actual_df.first().predicted_revenue == pytest.approx(2.0, rel=1e-3)


def test_models_handle_single_reader_and_duplicate_titles(spark, make_data):
    posts = [
        post(n, article_title="same words" if n < 4 else f"only{n}")
        for n in range(1, 21)
    ]
    data = make_data(
        client_events=[make_event(), make_event("ad_impression")], post_metadata=posts
    )
    assert collect_rows(reader_segments(spark, data)) == [("u", 1, 0, 0.0)]
    assert_rows_equal(
        title_topic_roi(spark, data).select("topic", "posts"), [(0, 3), (-1, 17)]
    )
    assert ad_click_model(spark, data).first().click_probability == 0.5


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    result = to_pandas(daily_pageview_forecast(spark, data_dir))
    sql = """SELECT property_name, d::DATE, count(*) FILTER (local_time::DATE = d::DATE),
                    count(*) FILTER (local_time::DATE = d::DATE - 7) AS earlier
             FROM ${human_events}, range(DATE '2025-10-27', DATE '2025-11-03', INTERVAL 1 DAY) AS days(d)
             WHERE type = 'page_impression' GROUP BY 1, 2 QUALIFY sum(earlier) OVER (PARTITION BY property_name) > 0"""
    assert_rows_equal(
        to_tuples(result.iloc[:, :4]), run_duckdb_query(data_dir, sql).fetchall()
    )
    assert result.forecast.between(0, np.inf, inclusive="left").all()
    if result.actual.sum() >= 1000:
        assert (result.forecast - result.actual).abs().sum() <= (
            result.week_before - result.actual
        ).abs().sum()


def test_forecast_does_not_leak_holdout_week(spark, medium_data, altered):
    training_data = altered(
        "SELECT * FROM client_events WHERE timestamp < '2025-10-27 04:00:00'"
    )
    results = (
        daily_pageview_forecast(spark, data) for data in (medium_data, training_data)
    )
    assert_same_predictions(*results, ["property_name", "day"], "forecast")


def test_price_regression_matches_least_squares(spark, data_dir):
    sql = """SELECT property_name AS site, wp_post_id, 1.0::DOUBLE AS one, ln(lexeme_count) AS length,
                    sentiment::DOUBLE AS tone, ln(1000 * revenue) AS price
             FROM client_events JOIN post_metadata USING (property_name, wp_post_id)
             WHERE NOT is_bot AND type = 'ad_impression' AND revenue > 0 AND lexeme_count > 0 AND isfinite(sentiment)"""
    expected = []
    for site, rows in to_pandas(run_duckdb_query(data_dir, sql)).groupby("site"):
        design_matrix = rows[["one", "length", "tone"]].to_numpy()
        coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, rows.price)
        fit = [
            *map(float, coefficients),
            float(np.sqrt(np.mean((design_matrix @ coefficients - rows.price) ** 2))),
        ]
        expected.append(
            (
                site,
                len(rows),
                *(fit if rank == 3 and rows.wp_post_id.nunique() >= 10 else [None] * 4),
            )
        )
    assert_rows_equal(ad_price_regression(spark, data_dir), expected)


def test_price_regression_returns_nulls_for_collinear_features(spark, make_data):
    posts = [
        post(n, lexeme_count=[300, 7001][n % 2], sentiment=[0.1, 0.7][n % 2])
        for n in range(1, 14)
    ]
    posts += [
        post(n, property_name="b", lexeme_count=777, sentiment=n / 20)
        for n in range(1, 14)
    ]
    events = [
        make_event(
            "ad_impression", wp_post_id=n % 13 + 1, revenue=n / 999, property_name=site
        )
        for n in range(1, 60)
        for site in "ab"
    ]
    actual_df = ad_price_regression(
        spark, make_data(client_events=events, post_metadata=posts)
    )
    assert_rows_equal(actual_df, [(site, 59, None, None, None, None) for site in "ab"])


@pytest.mark.parametrize(
    "data", ["large_data", "medium_data", "small_data", "awkward_data"]
)
def test_segments_have_low_within_cluster_variance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = """SELECT user_id, website_category
             FROM ${human_events} JOIN ${post_categories} USING (property_name, wp_post_id)
             WHERE type = 'page_impression' AND has_reader"""
    views = to_pandas(run_duckdb_query(data_dir, sql))
    counts = Counter(views.website_category)
    top_categories = sorted(counts, key=lambda name: (-counts[name], name))[:15]
    pivot = pd.crosstab(
        views.user_id,
        views.website_category.where(
            views.website_category.isin(top_categories), "/rest"
        ),
    )
    actual = to_pandas(reader_segments(spark, data_dir)).set_index("user_id")
    assert len(actual) == len(pivot)
    actual = actual.loc[pivot.index]
    assert (
        actual.page_views.tolist() == pivot.sum(axis=1).tolist()
        and actual.segment.between(0, 7).all()
    )

    profiles = pivot.div(pivot.sum(axis=1), axis=0)
    centroids = profiles.groupby(actual.segment).mean()
    assigned_distance = np.linalg.norm(
        profiles.to_numpy() - centroids.loc[actual.segment].to_numpy(), axis=1
    )
    nearest_distance = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert np.allclose(assigned_distance, actual.distance, atol=1e-9)
    assert np.mean(assigned_distance <= nearest_distance + 1e-9) >= 0.99
    assert (assigned_distance**2).sum() <= 0.55 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_recommendations(spark, data_dir):
    sql = """SELECT user_id, (property_name, wp_post_id), min(timestamp) < '2025-10-28' FROM ${human_events}
             WHERE type = 'page_impression' AND has_reader AND wp_post_id <> 0 GROUP BY ALL"""
    reads = run_duckdb_query(data_dir, sql).fetchall()
    train = {(user, tuple(item)) for user, item, is_train in reads if is_train}
    candidates = {item for _, item in train}
    unread = {
        user: len(candidates) - count
        for user, count in Counter(user for user, _ in train).items()
        if count >= 3
    }

    actual = to_pandas(article_recommendations(spark, data_dir)).sort_values(
        ["user_id", "position"]
    )
    recommended = set(zip(actual.user_id, zip(actual.property_name, actual.wp_post_id)))
    assert (
        len(recommended) == len(actual)
        and not recommended & train
        and {item for _, item in recommended} <= candidates
    )
    by_user = actual.groupby("user_id")
    assert by_user.position.agg(list).to_dict() == {
        user: list(range(1, min(10, n) + 1)) for user, n in unread.items() if n
    }
    assert (
        np.isfinite(actual.score).all() and by_user.score.is_monotonic_decreasing.all()
    )

    holdout = {
        (user, tuple(item))
        for user, item, is_train in reads
        if not is_train and user in unread and tuple(item) in candidates
    }
    if len(holdout) >= 1000:
        assert len(holdout & recommended) >= 20 * sum(
            10 / unread[user] for user, _ in holdout
        )


@pytest.mark.parametrize(
    ("count", "first_depth"), [(10, recommendations.FIRST_DEPTH), (2, 2)]
)
def test_recommendations_match_brute_force_scoring(
    spark, medium_data, count, first_depth
):
    cutoff = datetime(2025, 10, 28)
    reads = recommendations.get_first_reads(
        Tables(spark, medium_data).client_events(), cutoff
    )
    popularity = recommendations.compute_popularity(reads, cutoff)
    links = recommendations.compute_covisitation(reads, popularity)
    shares = {
        row[:2]: (row.site_share, row.network_share) for row in popularity.collect()
    }
    history = defaultdict(set)
    strengths = defaultdict(Counter)
    for user, site, post_id, _ in reads.collect():
        history[user].add((site, post_id))
    for site, post_id, target, strength in links.collect():
        strengths[site, post_id][tuple(target)] = strength
    paths = sorted(
        (user, read_at, (site, post_id))
        for user, site, post_id, read_at in reads.collect()
    )
    assert all(
        strengths[a][b] and strengths[b][a]
        for (user_a, _, a), (user_b, _, b) in pairwise(paths)
        if user_a == user_b
    )

    expected = []
    for user, seen in (
        (user, seen) for user, seen in history.items() if len(seen) >= 3
    ):
        link_scores, site_counts = sum(
            (strengths[item] for item in seen), Counter()
        ), Counter(site for site, _ in seen)
        scores = {
            item: recommendations.LINK_WEIGHT
            * (link_scores[item] / len(seen))
            / recommendations.STRENGTH_SCALE
            + recommendations.SITE_WEIGHT
            * (site_counts[item[0]] / len(seen))
            * shares[item][0]
            + recommendations.NETWORK_WEIGHT * shares[item][1]
            for item in shares.keys() - seen
        }
        top_k = sorted((-score, item) for item, score in scores.items())[:count]
        expected += [
            (user, position, *item, -score)
            for position, (score, item) in enumerate(top_k, start=1)
        ]
    assert_rows_equal(
        recommendations.rank_unread_posts(
            reads, popularity, links, count, first_depth=first_depth
        ),
        expected,
    )


def test_recommends_remaining_posts_when_nearly_all_are_read(spark, make_data):
    read_at = datetime(2025, 10, 1)
    events = [make_event(at=read_at, wp_post_id=n) for n in range(1, 2501)]
    events += [
        make_event(at=datetime(2020, 1, 1), wp_post_id=n, user_id="other")
        for n in (9001, 9002)
    ]
    actual_df = article_recommendations(spark, make_data(client_events=events))
    assert_rows_equal(
        actual_df.select("user_id", "position", "wp_post_id"),
        [("u", 1, 9001), ("u", 2, 9002)],
    )


def test_title_categories(spark, data_dir):
    sql = """SELECT property_name, wp_post_id, website_category,
                    coalesce(wp_publish_date < '2025-10-01', false) AND website_category <> 'homepage' AS early
             FROM post_metadata JOIN ${post_categories} USING (property_name, wp_post_id)
             WHERE article_title IS NOT NULL"""
    posts = to_pandas(run_duckdb_query(data_dir, sql))
    class_counts = posts[posts.early].website_category.value_counts()
    classes = class_counts[class_counts * 100 >= class_counts.sum()].index
    train_mask = posts.early & posts.website_category.isin(classes)
    actual = to_pandas(title_category_classifier(spark, data_dir))
    assert_rows_equal(
        to_tuples(actual.iloc[:, :3]), to_tuples(posts[~train_mask].iloc[:, :3])
    )
    assert actual.predicted_category.isin(classes).all()
    if train_mask.sum() >= 3000:
        eval_set = actual[actual.website_category.isin(classes)]
        assert (eval_set.predicted_category == eval_set.website_category).mean() >= 0.8


def test_title_categories_ignore_case_and_handle_titles_without_tokens(
    spark, make_data
):
    def make_post(post_id: int, title: str, category: str, year: int = 2020) -> dict:
        return post(
            post_id,
            article_title=title,
            permalink=f"https://h/{category}/",
            wp_publish_date=datetime(year, 1, 1),
        )

    def predict(*posts: dict) -> list[str]:
        predictions_df = title_category_classifier(
            spark, make_data(post_metadata=list(posts))
        )
        return [
            row.predicted_category
            for row in predictions_df.orderBy("wp_post_id").collect()
        ]

    train = [
        make_post(1, "straße " * 3, "travel"),
        make_post(2, "soup", "food"),
        make_post(3, "soup pie", "food"),
    ]
    assert predict(
        *train,
        make_post(4, "STRASSE", ""),
        make_post(5, "", ""),
        make_post(6, "new", ""),
    ) == ["travel", "food", "food"]
    assert predict(make_post(1, "!", "food"), make_post(2, "soup", "food", 2026)) == [
        "food"
    ]
    assert predict(make_post(1, "soup", "food"), make_post(2, "pie", "")) == ["food"]
    assert predict(make_post(1, "soup", "")) == [None]


def test_title_categories_use_full_200k_word_vocabulary(spark):
    posts = spark.range(210_000).selectExpr(
        "'a' AS property_name",
        "id AS wp_post_id",
        "concat('w', id * 37 % 200000) AS article_title",
        "concat('https://h/c', id * 37 % 200000 % 10) AS permalink",
        "if(id < 200000, TIMESTAMP_NTZ '2020-01-01', TIMESTAMP_NTZ '2026-01-01') AS wp_publish_date",
    )
    assert (
        classify_titles(posts, datetime(2025, 1, 1))
        .where("predicted_category = website_category")
        .count()
        == 10_000
    )


def test_topics_fit_small_corpus_and_ignore_html_markup(spark, make_data):
    titles = [
        "<em>Hot</em> soup &amp; pie",
        "Soup or pie",
        "Pie, soup",
        "SOUP",
        "<em>Rail</em> trip &amp; map",
    ]
    titles += ["A trip by rail", "L&#39;&eacute;t&eacute; trip"]
    data = make_data(
        post_metadata=[
            post(post_id, article_title=title) for post_id, title in enumerate(titles)
        ]
    )
    actual_df = assign_topics(Tables(spark, data).post_metadata(), topics=2)
    assert_rows_equal(
        actual_df.groupBy("top_words").count(), [("pie soup", 4), ("trip rail", 3)]
    )


def test_topic_totals_reconcile_with_source_articles_and_revenue(spark, data_dir):
    actual = to_pandas(title_topic_roi(spark, data_dir))
    sql = """SELECT count(DISTINCT (property_name, wp_post_id)), count(*) FILTER (type = 'page_impression'),
                    sum(earned)::DOUBLE
             FROM post_metadata LEFT JOIN ${human_events} USING (property_name, wp_post_id)
             WHERE post_type NOT IN ('page', 'hub-page', 'promo_grid', 'contest', 'content_module')"""
    assert actual.topic.is_unique
    assert (
        actual.posts.sum(),
        actual.page_views.sum(),
        actual.revenue.sum(),
    ) == pytest.approx(run_duckdb_query(data_dir, sql).fetchall()[0])


def test_topics_recover_categories_without_labels(spark, large_data):
    actual = to_pandas(assign_topics(Tables(spark, large_data).post_metadata()))
    purity = pd.crosstab(actual.topic, actual.category).max(axis=1).sum() / len(actual)
    assert purity >= 3 * actual.category.value_counts(normalize=True).max()
