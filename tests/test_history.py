from offerlake.plans.history import add_to_history
from tests.builders import Delivery, day
from tests.support import rows

VERSION_COLUMNS = "version", "valid_from", "valid_to", "days_seen", "pay_texts"


def test_late_file_splits_version_and_correction_merges_it_back(build, tmp_path):
    def update_history(*deliveries):
        table = add_to_history(build.landing(*deliveries).records, str(tmp_path))
        return rows(table.read(), *VERSION_COLUMNS)

    def make_delivery(offset, pay, time="180000"):
        return Delivery(
            "protocol", offset, [{"id": "a", "salary_info": pay}], time=time
        )

    original_pay = [{"salary": "100 zł"}, None]
    pay_texts = ["100 zł", None]
    assert update_history(
        make_delivery(0, original_pay), make_delivery(50, original_pay)
    ) == [(1, day(0), None, 2, pay_texts)]
    for _ in range(2):
        assert update_history(make_delivery(9, "N/A")) == [
            (1, day(0), day(9), 1, pay_texts),
            (2, day(9), day(50), 1, None),
            (3, day(50), None, 1, pay_texts),
        ]
    assert update_history(make_delivery(9, original_pay, "190000")) == [
        (1, day(0), None, 3, pay_texts)
    ]
