"""Rental reports and OLAP queries against plain SQL run by DuckDB over the same tables."""

import pytest

from lakeshore.plans import olap, rentals
from tests.conftest import assert_same_rows

CASES = [
    (rentals.top_titles_job, rentals.TOP_TITLES_SQL, True),
    (rentals.top_cities_job, rentals.TOP_CITIES_SQL, True),
    (rentals.revenue_by_month_job, rentals.REVENUE_BY_MONTH_SQL, False),
    (rentals.revenue_title_city_month_job, rentals.REVENUE_TITLE_CITY_MONTH_SQL, False),
    (rentals.sales_by_category_job, rentals.SALES_BY_CATEGORY_SQL, False),
    (rentals.sales_by_store_job, rentals.SALES_BY_STORE_SQL, False),
    (rentals.contact_list_job, rentals.CONTACT_LIST_SQL, False),
    (rentals.film_list_job, rentals.FILM_LIST_SQL, False),
    (rentals.actor_info_job, rentals.ACTOR_INFO_SQL, False),
    (rentals.film_features_1nf_job, rentals.FILM_FEATURES_1NF_SQL, False),
    (rentals.inventory_in_stock_job, rentals.INVENTORY_IN_STOCK_SQL, False),
    (rentals.film_stock_job, rentals.FILM_STOCK_SQL, False),
    (rentals.inventory_holder_job, rentals.INVENTORY_HOLDER_SQL, False),
    (rentals.customer_balance_job, rentals.CUSTOMER_BALANCE_SQL, False),
    (rentals.rewards_report_job, rentals.REWARDS_REPORT_SQL, False),
    (rentals.big_spenders_job, rentals.BIG_SPENDERS_SQL, False),
    (olap.olap_base_job, olap.OLAP_BASE_SQL, True),
    (olap.olap_slice_job, olap.OLAP_SLICE_SQL, True),
    (olap.olap_dice_job, olap.OLAP_DICE_SQL, True),
    (olap.olap_roll_up_job, olap.OLAP_ROLL_UP_SQL, True),
    (olap.olap_drill_down_job, olap.OLAP_DRILL_DOWN_SQL, True),
    (olap.cube_job, olap.CUBE_SQL, False),
    (olap.grouping_sets_job, olap.GROUPING_SETS_SQL, False),
    (olap.cube_by_union_job, olap.CUBE_BY_UNION_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql, ordered=ordered)


def test_nicer_film_list_and_staff_list(spark, sf_mid):
    from lakeshore.sources.tables import read_table

    films = read_table(spark, sf_mid, "films")
    plain = {r.fid: r.actors for r in rentals.film_list(films).collect()}
    nicer = {r.fid: r.actors for r in rentals.film_list(films, nicer=True).collect()}
    assert plain.keys() == nicer.keys()
    fid = next(iter(plain))
    first = plain[fid].split(", ")[0]
    given, family = first.split(" ", 1)
    assert nicer[fid].split(", ")[0] == given.capitalize() + family.capitalize()
    staff = rentals.staff_list(read_table(spark, sf_mid, "stores")).collect()
    assert len(staff) == 12 and all(r.id == 2 * r.sid - 1 for r in staff)
