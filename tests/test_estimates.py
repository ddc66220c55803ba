"""Validate sketches and ML models against exact results and held-out data."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from offerlake.analytics import technologies
from offerlake.analytics.forecast import demand_forecast
from offerlake.analytics.pay import QUANTILES, pay_quantiles
from offerlake.analytics.pay_model import estimate_pay, build_pay_examples
from offerlake.analytics.segments import stack_segments
from offerlake.analytics.spec_model import infer_specs
from offerlake.queries import market
from offerlake.queries.expected import load_expected_sql
from tests.builders import ID, day, mention, offer, salary
from tests.support import connect_duckdb, rows, get_sample_dir


def periods(offset):
    return f"{day(offset):%Y-%m}", f"{day(offset):%Y}", "ALL"


def test_distinct_employer_estimates_are_close_to_exact_counts(build, dimensions):
    rng = random.Random(8)
    samples = [
        (n, rng.choice([-1, 0, 0, 31]), rng.randrange(9000)) for n in range(12_000)
    ]
    offers = [
        offer(n, offset, company_name=rng.choice(["Firm", " FIRM"]) + str(employer))
        for n, offset, employer in samples
    ]
    offers += [offer(-1, company_name="n/a"), offer(-2, None, company_name="Undated")]
    mentions = [
        mention(row["offer_id"], name) for row in offers for name in ("Java", "java 17")
    ]
    employers_by_period = defaultdict(list)
    for _, offset, employer_id in samples:
        for period in periods(offset):
            employers_by_period[period].append(employer_id)

    sketches = technologies.build_employer_sketches(
        build.silver(offers, mentions), dimensions
    )
    assert rows(technologies.estimate_distinct_employers(sketches)) == [
        (
            ID["Java"],
            period,
            len(employer_ids),
            pytest.approx(len(set(employer_ids)), rel=0.03),
        )
        for period, employer_ids in sorted(employers_by_period.items())
    ]


def test_pay_quantile_rank_error_is_within_one_percent(build):
    rng = random.Random(9)
    samples = [
        (rng.choice([-1, 0, 31]), int(rng.lognormvariate(9, 1))) for _ in range(20_000)
    ]
    salaries = [salary(offset, pay) for offset, pay in samples]
    salaries += [salary(0, 1, contract_type=None), salary(0, None)]
    result_df = pay_quantiles(
        build.silver(
            [offer(offset, offset) for offset in (-1, 0, 31)], salaries=salaries
        )
    )
    estimates = result_df.collect()
    assert len(estimates) == 6
    for row in estimates:
        amounts = [pay for offset, pay in samples if row.period_name in periods(offset)]
        assert row.salary_rows == len(amounts)
        for name, p in QUANTILES.items():
            assert (
                np.quantile(amounts, p - 0.01)
                <= row[name]
                <= np.quantile(amounts, p + 0.01)
            )


def test_distinct_employer_estimates_on_sample_tables(spark):
    data_dir = get_sample_dir("sf0.01")
    exact_rows = (
        connect_duckdb(data_dir)
        .sql(load_expected_sql("exact_employer_counts"))
        .fetchall()
    )
    expected = [
        (*row[:-1], pytest.approx(row[-1], rel=0.05, abs=1)) for row in exact_rows
    ]
    assert rows(market.approx_distinct_employers(spark, data_dir)) == expected


def test_pay_quantiles_on_sample_tables(spark):
    data_dir = get_sample_dir("sf0.01")
    exact_rows = (
        connect_duckdb(data_dir).sql(load_expected_sql("sorted_pays")).fetchall()
    )
    approx_rows = rows(market.approx_salary_quantiles(spark, data_dir))
    for (*key, count, p10, p50, p90), (*exact_key, amounts) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert (key, count) == (exact_key, len(amounts))
        for p, estimate in ((0.1, p10), (0.5, p50), (0.9, p90)):
            min_rank = max(math.floor((p - 0.01) * count), 1)
            max_rank = min(math.ceil((p + 0.01) * count + 1), count)
            assert (
                amounts[min_rank - 1] - 1e-6 <= estimate <= amounts[max_rank - 1] + 1e-6
            )


def build_salary_market(build, held_out_factor=1):
    rng = random.Random(10)
    offers = [offer(-1, None, levels=None, contracts=[None])]
    mentions = []
    salaries = []
    for n in range(1500):
        offset = n % 100
        level = rng.choice(["Junior", "Mid", "Senior"])
        requires_java = rng.random() < 0.5
        offers.append(offer(n, offset, levels=[level], title=rng.choice([None, "Dev"])))
        mentions.append(mention(n, "Java" if requires_java else None))
        pay = {"Junior": 7000, "Mid": 14_000, "Senior": 24_000}[level] * (
            1.3 if requires_java else 1
        )
        pay *= rng.uniform(0.9, 1.1) * (
            held_out_factor if offset > 78 else 160 if n % 97 == 0 else 1
        )
        salaries.append(salary(n, int(pay) if n % 7 else 0))
    return build.silver(offers, mentions, salaries)


def test_pay_model_beats_median_baseline_without_holdout_leakage(build, tmp_path):
    silver = build_salary_market(build)
    predictions = (
        estimate_pay(silver, str(tmp_path / "model")).orderBy("offer_id").toPandas()
    )
    train, test = (
        predictions[predictions.split == split] for split in ("TRAIN", "TEST")
    )
    assert set(test.offer_id % 100) == set(range(79, 100))
    assert (predictions.split == "UNLABELLED").equals(predictions.actual_pay.isna())
    mae = (test.estimated_pay - test.actual_pay).abs().mean()
    assert mae < 0.25 * (train.actual_pay.median() - test.actual_pay).abs().mean()

    reloaded_df = PipelineModel.load(str(tmp_path / "model")).transform(
        build_pay_examples(silver)
    )
    perturbed_df = estimate_pay(
        build_salary_market(build, held_out_factor=3), str(tmp_path / "other")
    )
    for scored_df in (reloaded_df, perturbed_df):
        estimates = [pay for _, pay in rows(scored_df, "offer_id", "estimated_pay")]
        assert estimates == pytest.approx(list(predictions.estimated_pay))


def test_specs_are_inferred_for_held_out_and_unlabelled_offers(
    build, dimensions, tmp_path
):
    rng = random.Random(11)
    tool_by_spec = {
        "Data": "Spark",
        "Backend": "Spring",
        "DevOps": "Helm",
        "Testing": "Cypress",
    }
    labels = [rng.choice(list(tool_by_spec)) for _ in range(800)]
    offers = [
        offer(n, n % 100, specs=[spec] if n % 9 else None)
        for n, spec in enumerate(labels)
    ]
    mentions = [
        mention(n, name)
        for n, spec in enumerate(labels)
        for name in (tool_by_spec[spec], "Git", None)
    ]
    silver = build.silver(offers, mentions)
    predictions = infer_specs(silver, dimensions, str(tmp_path / "model")).collect()

    assert Counter(row.split for row in predictions) == {
        "TRAIN": 562,
        "TEST": 149,
        "UNLABELLED": 89,
    }
    assert all(row.predicted_spec_id == ID[labels[row.offer_id]] for row in predictions)
    assert all(0.5 < row.confidence <= 1 for row in predictions)


@pytest.mark.parametrize(
    "older_offers, pay, spec", [(0, None, None), (1, 9000, ID["Backend"])]
)
def test_models_handle_zero_or_one_training_example(
    build, dimensions, tmp_path, older_offers, pay, spec
):
    offers = [offer(1, 50)] + [offer(2, 0)] * older_offers
    silver = build.silver(offers, salaries=[salary(1, 5000), salary(2, 9000)])
    pay_predictions = estimate_pay(silver, str(tmp_path / "pay"))
    assert rows(pay_predictions, "estimated_pay") == [(pytest.approx(pay),)] * len(
        offers
    )
    spec_predictions = infer_specs(silver, dimensions, str(tmp_path / "spec"))
    assert rows(spec_predictions, "predicted_spec_id") == [(spec,)] * len(offers)


@pytest.mark.parametrize("segments", [3, 30])
def test_segment_distances_are_measured_to_cluster_centroid(
    build, dimensions, tmp_path, segments
):
    rng = random.Random(12)
    names = ["python", "sql", "postgres", "java"]
    stacks = np.array(
        [
            [rng.random() < probability for probability in (0.8, 0.5, 0.1, 0.3)]
            for _ in range(400)
        ]
    )
    mentions = [
        mention(n, name)
        for n, stack in enumerate(stacks)
        for name in np.extract(stack, names)
    ]
    silver = build.silver(
        map(offer, range(400)), [*mentions, *mentions[:50], mention(999, "sql")]
    )
    result = (
        stack_segments(silver, dimensions, str(tmp_path), segments)
        .sort("offer_id")
        .toPandas()
    )

    assert list(result.offer_id) == list(np.flatnonzero(stacks.any(axis=1)))
    vectors = stacks[result.offer_id]
    centroids = np.array(
        [vectors[result.segment == segment].mean(axis=0) for segment in result.segment]
    )
    assert list(result.distance) == pytest.approx(
        np.linalg.norm(vectors - centroids, axis=1)
    )
    assert len(set(zip(map(tuple, vectors), result.segment))) == len(
        set(map(tuple, vectors))
    )
    assert (result.distance**2).sum() < 0.6 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()


def test_forecast_captures_weekly_seasonality_without_horizon_leakage(build):
    def run_forecast(horizon_factor):
        daily_counts = {
            offset: 3 if day(offset).weekday() > 4 else 12 for offset in range(70)
        } | {0: 200, 40: 0}
        offsets = [
            offset
            for offset, n in daily_counts.items()
            for _ in range(n * (horizon_factor if offset > 55 else 1))
        ]
        offers = [offer(n, offset) for n, offset in enumerate([*offsets, None])]
        offers_df = build.table("silver_offers", [*offers, offer(-1, 60, portal="new")])
        return demand_forecast(offers_df).orderBy("forecast_date").toPandas()

    baseline = run_forecast(1)
    doubled = run_forecast(2)
    assert list(baseline.forecast_date) == [day(offset) for offset in range(56, 70)]
    assert (
        list(baseline.forecast_offers)
        == list(baseline.actual_offers)
        == list(doubled.forecast_offers)
    )
