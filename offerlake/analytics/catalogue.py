"""Registry that maps each analysis name to a function of Silver and the dimensions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from offerlake.analytics import (
    forecast,
    market,
    pay,
    requirements,
    technologies,
    vacancies,
)
from offerlake.operators.dimensions import Dimensions
from offerlake.operators.silver import Silver

ANALYSES: Mapping[str, Callable[[Silver, Dimensions], DataFrame]] = {
    "city_market": market.city_market,
    "offer_subtotals": lambda silver, _: market.offer_subtotals(silver.offers),
    "top_employers": lambda silver, _: market.top_employers(silver),
    "rolling_mode_share": lambda silver, _: market.rolling_mode_share(silver.offers),
    "contract_pay_gap": lambda silver, _: pay.contract_pay_gap(silver),
    "repost_pay_changes": lambda silver, _: pay.repost_pay_changes(silver),
    "salary_outliers": lambda silver, _: pay.salary_outliers(silver),
    "approx_salary_quantiles": lambda silver, _: pay.pay_quantiles(silver),
    "technology_ranking": technologies.technology_ranking,
    "technology_pay": technologies.technology_pay,
    "technology_pairs": technologies.technology_pairs,
    "technology_bundles": technologies.technology_bundles,
    "requirement_technologies": requirements.named_technologies,
    "vacancy_clusters": lambda silver, _: vacancies.vacancy_clusters(silver.offers),
    "demand_forecast": lambda silver, _: forecast.demand_forecast(silver.offers),
}
