"""Test appending CSV files to a loaded warehouse. All personal data and corrupt records are synthetic."""

import pytest

from tests.comparison import format_rows
from tests.interruption import inject_failure
from tillhouse.cli import main
from tillhouse.plans import rekeying
from tillhouse.plans.star_schema import import_sources
from tillhouse.plans.targets import load_targets
from tillhouse.schema import FEEDS


@pytest.fixture
def loaded(warehouse, shop):
    import_sources(shop, warehouse)
    return warehouse


def write_landing_file(folder, file_number=1, **records) -> str:
    folder.mkdir(exist_ok=True)
    for feed in FEEDS:
        if feed.name in records:
            (folder / f"{feed.name} {file_number}.csv").write_text(
                "\n".join([feed.header, *records[feed.name]])
            )
    return str(folder)


def get_appended_sales(warehouse, *columns) -> list[str]:
    appended = (
        warehouse.read("sales_fact")
        .filter("delivery != 'full'")
        .orderBy("transaction_id")
    )
    return format_rows(appended, "transaction_id", *columns)


@pytest.mark.parametrize("step", ["quarantine_delivery", "append_delivery"])
def test_second_source_key_mapping_is_stable_after_failure(loaded, tmp_path, step):
    first_dir = write_landing_file(
        tmp_path / "first",
        customers=["10,Flo,F,,,2024-01-01", "2,Gus,G,,,2024-01-01"],
        stores=["1,Delta,,West,"],
        products=["1,Cap,,,4,9"],
        sales=[
            "50,2,1,1,2024-06-01,1,9,0",
            "1,10,1,1,2024-06-01,2,9,0",
            "2,3,1,1,2024-06-01,1,9,0",
        ],
    )
    second_dir = write_landing_file(
        tmp_path / "second",
        promo_sales=["50,2,1,1,2024-07-01,5,9,0,,", "3,10,1,1,2024-07-01,3,9,0,,"],
    )
    with inject_failure(rekeying, step):
        rekeying.load_folder_with_new_keys(loaded, first_dir)
    for folder in (second_dir, first_dir, second_dir):
        assert main(["add-source", loaded.database, folder]) == 0

    customers = loaded.read("dim_customer").orderBy("customer_id")
    assert format_rows(customers, "customer_id", "first_name")[4:] == [
        "5 Ed",
        "6 Gus",
        "7 Flo",
    ]
    foreign_keys = ["customer_id", "product_id", "store_id"]
    assert get_appended_sales(loaded, *foreign_keys, "profit") == [
        "9 7 7 5 10.00",
        "10 6 7 5 5.00",
        "11 7 7 5 15.00",
    ]
    assert sorted(format_rows(loaded.read("delivery_quarantine"), "reason")) == [
        "already_stored",
        "unknown_reference",
    ]
    assert rekeying.key_map(loaded).count() == 7


def test_upserts_valid_targets_and_quarantines_invalid_ones(warehouse, tmp_path):
    def load_csv(filename, *records):
        (tmp_path / filename).write_text(
            "\n".join(["region,target_month,monthly_target", *records])
        )
        return sorted(format_rows(load_targets(warehouse, str(tmp_path / filename))))

    load_csv("plan.csv", "North,2024-06-01,50", "South,2024-06-01,40")
    valid = ["North,2024-06-01,0", "North,2024-06-01,0", "north,2024-06-01,-5"]
    invalid = [
        ",2024-06-01,1",
        "South,June,1",
        "South,2024-06-01,1.5",
        "South,2024-06-01",
        "South,2024-06-01,1,2",
    ]
    for _ in range(2):
        stored = load_csv("revision.csv", *valid, *invalid)
        assert stored == [
            "North 2024-06-01 0",
            "South 2024-06-01 40",
            "north 2024-06-01 -5",
        ]
        reasons = sorted(format_rows(warehouse.read("target_quarantine"), "reason"))
        assert reasons == [
            "bad_type",
            "bad_type",
            "malformed",
            "malformed",
            "missing_required",
        ]
