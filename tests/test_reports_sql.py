"""Reports and dimensions against SQL over the same tables, odd rows included."""

import pytest

from lakeshore.plans import arrival_star, host_visits, listening_history, travel_places
from tests.conftest import assert_same_rows

CASES = {
    "arrival_code_usage": (travel_places.arrival_code_usage_job, travel_places.ARRIVAL_CODE_USAGE_SQL),
    "overstays": (travel_places.overstays_job, travel_places.OVERSTAYS_SQL),
    "geography_dimension": (travel_places.geography_dimension_job, travel_places.GEOGRAPHY_DIMENSION_SQL),
    "host_visits": (host_visits.host_visits_job, host_visits.HOST_VISITS_SQL),
    "song_reactions": (listening_history.song_reactions_job, listening_history.SONG_REACTIONS_SQL),
    "stage_listening_sources": (listening_history.stage_listening_sources_job, listening_history.STAGE_LISTENING_SOURCES_SQL),
    "user_history": (listening_history.user_history_dimension_job, listening_history.USER_HISTORY_SQL),
    "arrivals_star": (lambda s, d: arrival_star.arrivals_star_load_job(s, d).drop("person_key"), arrival_star.ARRIVALS_STAR_FACT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_result_equals_sql(spark, sf_mid, odd_dir, name, folder):
    data_dir = odd_dir if folder == "odd" else sf_mid
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), data_dir, sql)
