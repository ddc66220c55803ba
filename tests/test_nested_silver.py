"""Tests that analyses return the same results on nested Silver as on flat child tables."""

import pytest
from pyspark.sql.functions import collect_list, lit, struct

from offerlake.analytics import market, pay, technologies
from offerlake.operators import findings
from offerlake.queries.expected import load_expected_sql
from offerlake.sources.dataset import Dataset
from offerlake.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_tables
from tests.support import assert_matches_sql

ANALYSES = {
    "city_market": market.city_market,
    "technology_pay": technologies.technology_pay,
    "repost_pay_changes": lambda silver, _: pay.repost_pay_changes(silver),
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return Dataset(
        spark, write_edge_case_tables(tmp_path_factory.mktemp("flat"), seed=1)
    )


@pytest.fixture(scope="module")
def nested(spark, data):
    fields = {
        "technologies": ["technology_name", "requirement_type_id"],
        "salaries": [lit(0), *findings.SALARY_FIELDS],
    }
    offers_df = data.table("silver_offers")
    for kind, columns in fields.items():
        array_col = collect_list(struct(*columns)).alias(kind)
        arrays_df = data.table(f"silver_{kind}").groupBy("offer_id").agg(array_col)
        offers_df = offers_df.join(arrays_df, "offer_id", "left")
    warehouse = Warehouse.temporary(spark)
    warehouse.offers.append(offers_df)
    return warehouse.silver()


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_on_nested_silver_matches_reference_sql(data, nested, name):
    result_df = ANALYSES[name](nested, data.dimensions())
    assert assert_matches_sql(result_df, load_expected_sql(name), data.path)
