"""Listening behaviour queries against plain SQL run by DuckDB over the same tables."""

import pytest

from lakeshore.plans import listening as L
from tests.conftest import assert_same_rows

CASES = [
    (L.plays_by_hour_job, L.PLAYS_BY_HOUR_SQL),
    (L.anonymous_pages_job, L.ANONYMOUS_PAGES_SQL),
    (L.users_by_gender_job, L.USERS_BY_GENDER_SQL),
    (L.top_artist_job, L.TOP_ARTIST_SQL),
    (L.plays_between_home_visits_job, L.PLAYS_BETWEEN_HOME_VISITS_SQL),
    (L.plays_between_home_visits_rows_job, L.PLAYS_BETWEEN_HOME_VISITS_ROWS_SQL),
    (L.downgrade_phases_job, L.DOWNGRADE_PHASES_SQL),
    (L.plays_per_session_job, L.PLAYS_PER_SESSION_SQL),
    (L.song_title_counts_job, L.SONG_TITLE_COUNTS_SQL),
    (L.play_match_rate_job, L.PLAY_MATCH_RATE_SQL),
    (L.play_length_summary_job, L.PLAY_LENGTH_SUMMARY_SQL),
    (L.user_activity_job, L.USER_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
