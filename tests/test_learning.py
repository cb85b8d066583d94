"""Evaluate the models on held-out data."""

import re
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, reverse, when

from faresift.learning import (
    buy_or_wait,
    expected_fare,
    route_segments,
    selector_repair,
)
from faresift.plans.offers import get_dated_fares, read_offers
from faresift.plans.offers_sql import OFFERS_SQL
from faresift.plans.pages import item_texts
from faresift.schema import ITEM_TEXT_COLUMNS, ROUTE_KEY, ROUTE_DATE_KEY
from faresift.sources.pages import Selector, load_selectors, read_pages, read_selectors
from faresift.sources.stored import StoredTable
from tests.support.compare import assert_rows, collect_rows, fetch_sql_rows
from tests.support.made_up import make_df, make_offers_df
from tests.support.plain_pages import read_all

CUTOFF_DATE = date(2026, 3, 29)


def to_indexed_pandas(df, *key_columns):
    return pd.DataFrame(collect_rows(df)).set_index(list(key_columns)).sort_index()


def perturb_prices_from(offers, start_date):
    is_in_range = col("data_get_time").cast("date") >= start_date
    should_perturb = is_in_range & col("price").rlike("^[1-9][0-9]{2,4}$")
    return offers.withColumn(
        "price", when(should_perturb, reverse("price")).otherwise(col("price"))
    )


@pytest.fixture(scope="module")
def fare_run(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("fares")
    scores = expected_fare.train_and_score(
        read_offers(spark, sample_dir), CUTOFF_DATE, str(output_dir)
    )
    return to_indexed_pandas(scores, "offer_id"), output_dir


def test_fare_model_outperforms_route_median_baseline(spark, sample_dir, fare_run):
    scores, output_dir = fare_run
    holdout = fetch_sql_rows(
        sample_dir,
        f"""WITH {OFFERS_SQL}, earlier AS (SELECT * FROM date_fares WHERE fetch_day < '{CUTOFF_DATE}')
        SELECT offer_id, fare, coalesce(usual, (SELECT median(fare) FROM earlier)) AS usual
        FROM date_fares LEFT JOIN (
            SELECT departure_city, arrival_city, median(fare) AS usual FROM earlier GROUP BY ALL
        ) USING (departure_city, arrival_city) WHERE fetch_day >= '{CUTOFF_DATE}' ORDER BY offer_id""",
    )
    holdout = pd.DataFrame(holdout).set_index("offer_id")
    assert scores["fare"].equals(holdout["fare"])
    model_error = np.log(scores["value_ratio"]).abs().mean()
    baseline_error = np.log(holdout["fare"] / holdout["usual"]).abs().mean()
    assert model_error <= 0.9 * baseline_error
    metrics = StoredTable(spark, f"{output_dir}/quality").read().first()
    assert tuple(metrics) == pytest.approx((len(holdout), model_error, baseline_error))


def test_saved_fare_model_scores_without_prices(spark, sample_dir, fare_run):
    scores, output_dir = fare_run
    model = expected_fare.FareModel.load(spark, f"{output_dir}/model")
    holdout_df = get_dated_fares(read_offers(spark, sample_dir)).where(
        col("fetch_day") >= CUTOFF_DATE
    )
    predictions = to_indexed_pandas(
        model.predict(holdout_df.drop("price", "fare")), "offer_id"
    )
    assert np.allclose(predictions["expected_fare"], scores["expected_fare"])
    null_offer_prediction = model.predict(
        make_df(spark, "flight_offers", [{"offer_id": 1}])
    ).first()
    assert 100 < null_offer_prediction["expected_fare"] < 10_000


def test_holdout_prices_do_not_leak_into_fare_model(
    spark, sample_dir, fare_run, tmp_path
):
    offers = perturb_prices_from(read_offers(spark, sample_dir), CUTOFF_DATE)
    perturbed_scores = to_indexed_pandas(
        expected_fare.train_and_score(offers, CUTOFF_DATE, str(tmp_path)), "offer_id"
    )
    assert not perturbed_scores["fare"].equals(fare_run[0]["fare"])
    assert np.allclose(perturbed_scores["expected_fare"], fare_run[0]["expected_fare"])


def test_edge_case_offers_get_finite_scores(spark, awkward_dir):
    fare_scores = to_indexed_pandas(
        expected_fare.learn_expected_fare(spark, awkward_dir), "offer_id"
    )
    assert np.isfinite(np.log(fare_scores["expected_fare"])).all()
    drop_scores = to_indexed_pandas(
        buy_or_wait.learn_buy_or_wait(spark, awkward_dir), "fetch_day"
    )
    assert drop_scores["p_fall"].between(0, 1).all()


def test_predicts_price_drops_without_future_data_leakage(spark, sample_dir, tmp_path):
    offers = read_offers(spark, sample_dir)
    key_columns = [*ROUTE_DATE_KEY, "fetch_day"]
    result = buy_or_wait.train_and_score(offers, CUTOFF_DATE, str(tmp_path))
    expected_sql = f"""WITH {OFFERS_SQL}
        SELECT *, lead(low_fare) OVER (PARTITION BY {", ".join(ROUTE_DATE_KEY)} ORDER BY fetch_day)
            < low_fare AS fell
        FROM daily_lows QUALIFY fetch_day >= '{CUTOFF_DATE}'"""
    assert_rows(result.drop("p_fall"), fetch_sql_rows(sample_dir, expected_sql))

    labeled = to_indexed_pandas(result.where("fell IS NOT NULL"), *key_columns)
    n_positives = labeled["fell"].sum()
    n_negatives = (~labeled["fell"]).sum()
    auc = (
        labeled["p_fall"].rank()[labeled["fell"]].mean() - (n_positives + 1) / 2
    ) / n_negatives
    assert auc >= 0.58
    metrics = StoredTable(spark, f"{tmp_path}/quality").read().first()
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)

    perturbation_date = date(2026, 4, 2)
    perturbed_features = buy_or_wait.build_daily_low_features(
        perturb_prices_from(offers, perturbation_date)
    )
    perturbed_result = buy_or_wait.predict_price_drops(
        PipelineModel.load(f"{tmp_path}/model"), perturbed_features
    )
    is_unaffected = (col("fetch_day") >= CUTOFF_DATE) & (
        col("fetch_day") < perturbation_date
    )
    before, after = (
        to_indexed_pandas(df.where(is_unaffected), *key_columns)["p_fall"]
        for df in (result, perturbed_result)
    )
    assert np.allclose(before, after)


def test_route_segments_have_low_within_cluster_variance(spark, sample_dir):
    result = route_segments.learn_route_segments(spark, sample_dir)
    expected_sql = f"""WITH {OFFERS_SQL}
        SELECT departure_city, arrival_city, avg(ln(fare)) AS mean_log,
            stddev_pop(ln(fare)) AS spread_log,
            count(*) FILTER (transit_city LIKE '%上海%') / count(*) AS hub_share
        FROM route_fares GROUP BY ALL HAVING count(*) >= 20"""
    profiles = (
        pd.DataFrame(fetch_sql_rows(sample_dir, expected_sql))
        .set_index(ROUTE_KEY)
        .sort_index()
    )
    routes = to_indexed_pandas(result, *ROUTE_KEY)
    pd.testing.assert_frame_equal(routes[route_segments.FEATURE_COLUMNS], profiles)

    scaled = (profiles - profiles.mean()) / profiles.std(ddof=0)
    centroids = scaled.groupby(routes["segment"]).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == routes["segment"]).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(routes)), routes["segment"]].sum()
        <= 0.6 * scaled.size
    )


def test_identical_route_profiles_share_one_segment(spark):
    offers = make_offers_df(spark, *({"departure_city": city} for city in "abc" * 20))
    segments = route_segments.segment_routes(
        route_segments.build_route_profiles(offers)
    )
    assert [row["segment"] for row in segments.collect()] == [0, 0, 0]


def test_repaired_selectors_parse_unknown_layout(spark, sample_dir):
    proposals = load_selectors(selector_repair.learn_selector_repair(spark, sample_dir))
    repaired_df = item_texts(
        read_pages(spark, sample_dir), read_selectors(spark, sample_dir) + proposals
    )
    already_parsed_ids = [
        page["page_id"] for page in read_all(sample_dir) if page["usable"]
    ]
    recovered_rows = repaired_df.where(
        ~col("page_id").isin(already_parsed_ids)
    ).collect()
    assert len(recovered_rows) > 20
    assert (
        np.mean(
            [
                bool(re.search("[¥￥]", row["price_text"] or ""))
                for row in recovered_rows
            ]
        )
        > 0.9
    )
    assert_rows(
        repaired_df.where(col("page_id").isin(already_parsed_ids)),
        [
            {"page_id": page["page_id"], **item}
            for page in read_all(sample_dir)
            for item in page["items"]
        ],
    )


def make_renaming_redesign(pattern):
    """Return an HTML transform that renames `class` and `data-qa` values matching `pattern`."""

    def rename(match):
        return f"x{match[0][::-1]}" if re.search(pattern, match[0]) else match[0]

    return lambda html: re.sub('(?:(?<=class=")|(?<=data-qa="))[^"]*', rename, html)


def test_repair_handles_many_layouts(spark):
    def make_page(page_id):
        item = f'<li class="i{page_id}"><b>X1</b><i>¥{page_id}</i></li>'
        return {"page_id": page_id, "html": f'<ul class="l{page_id}">{item * 2}</ul>'}

    known_selectors = {
        "list": ".l0",
        "item": ".i0",
        "flight_no": ".i0 b",
        "price": ".i0 i",
    }
    selectors = [
        Selector(field, 1, selector) for field, selector in known_selectors.items()
    ]
    pages_df = make_df(
        spark, "search_pages", [make_page(page_id) for page_id in range(601)]
    )
    proposals = selector_repair.repair_selectors(pages_df, selectors).collect()
    assert sorted(row["try_order"] for row in proposals) == list(range(2, 2402))
    assert {
        (row["field_name"], row["selector"], row["n_used"]) for row in proposals
    } == {
        proposal
        for n in range(1, 601)
        for proposal in [
            ("list", f".l{n}", 1),
            ("item", f".l{n} .i{n}", 1),
            ("flight_no", f".i{n} b", 2),
            ("price", f".i{n} i", 2),
        ]
    }


@pytest.mark.parametrize("renamed", ["everything", "price", "item"])
def test_repair_recovers_texts_after_a_redesign(spark, sample_dir, renamed):
    selectors = read_selectors(spark, sample_dir)
    last_tokens = (
        re.findall(r"[\w-]+", rule.selector)[-1]
        for rule in selectors
        if rule.field_name == renamed
    )
    apply_redesign = make_renaming_redesign("|".join(last_tokens))
    pages = read_all(sample_dir)
    holdout_pages = {page["page_id"]: page for page in pages[::2] if page["items"]}
    pages_df = make_df(
        spark,
        "search_pages",
        [
            (
                page | {"html": apply_redesign(page["html"])}
                if page["page_id"] in holdout_pages
                else page
            )
            for page in pages
        ],
    )
    n_priced = sum(bool(item["price_text"]) for page in pages for item in page["items"])
    assert (
        item_texts(pages_df, selectors).where("price_text IS NOT NULL").count()
        < 0.7 * n_priced
    )
    proposals = load_selectors(selector_repair.repair_selectors(pages_df, selectors))
    extracted_items = {
        (row["page_id"], row["item_no"]): row
        for row in collect_rows(item_texts(pages_df, selectors + proposals))
    }
    for column in ITEM_TEXT_COLUMNS:
        matches = [
            extracted_items.get((page_id, item["item_no"]), {}).get(column, "lost")
            == item[column]
            for page_id, page in holdout_pages.items()
            for item in page["items"]
        ]
        assert np.mean(matches) >= 0.9, column
