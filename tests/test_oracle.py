"""Every query that has a SQL statement gives the same rows as that SQL run in DuckDB.

Runs on the smallest bundled scale and on the copy with NULLs, repeated rows and keys.
"""

from __future__ import annotations

import pytest

from coursegraph import jobs
from coursegraph.plans import activity, analytics, graph, learning, models, quality, recency_shift
from tests.conftest import data
from tests.helpers import assert_same_rows, duck

CASES = {
    "repeat_learner_recency": models.REPEAT_LEARNER_RECENCY_SQL,
    "user_user_details": models.USER_DETAILS_SQL,
    "user_user_details_legacy": models.USER_DETAILS_LEGACY_SQL,
    "user_user_language": models.USER_LANGUAGE_SQL,
    "course_content_details": models.COURSE_DETAILS_SQL,
    "asset_content_details": models.ASSET_DETAILS_SQL,
    "course_content_history": models.COURSE_HISTORY_SQL,
    "course_content_history_global": models.COURSE_HISTORY_GLOBAL_SQL,
    "asset_content_history": models.ASSET_HISTORY_SQL,
    "asset_content_history_global": models.ASSET_HISTORY_GLOBAL_SQL,
    "course_rating": models.COURSE_RATING_SQL,
    "asset_rating": models.ASSET_RATING_SQL,
    "nodes_customer": graph.NODES_CUSTOMER_SQL,
    "nodes_user": graph.NODES_USER_SQL,
    "nodes_language": graph.NODES_LANGUAGE_SQL,
    "nodes_course": graph.NODES_COURSE_SQL,
    "nodes_asset": graph.NODES_ASSET_SQL,
    "edges_works_at": graph.EDGES_WORKS_AT_SQL,
    "edges_works_at_global": graph.EDGES_WORKS_AT_GLOBAL_SQL,
    "edges_speaks": graph.EDGES_SPEAKS_SQL,
    "edges_enrolled": graph.EDGES_ENROLLED_SQL,
    "edges_watched": graph.EDGES_WATCHED_SQL,
    "edges_rated_course": graph.EDGES_RATED_COURSE_SQL,
    "edges_rated_course_global": graph.EDGES_RATED_COURSE_GLOBAL_SQL,
    "edges_rated_asset": graph.EDGES_RATED_ASSET_SQL,
    "graph_vertices": graph.GRAPH_VERTICES_SQL,
    "graph_edges": graph.GRAPH_EDGES_SQL,
    "graph_rejects": graph.GRAPH_REJECTS_SQL,
    "check_unique": quality.CHECK_UNIQUE_SQL,
    "check_not_null": quality.CHECK_NOT_NULL_SQL,
    "check_accepted_values": quality.CHECK_ACCEPTED_VALUES_SQL,
    "check_unique_composite": quality.CHECK_UNIQUE_COMPOSITE_SQL,
    "check_source_quality": quality.CHECK_SOURCE_QUALITY_SQL,
    "recency_distribution": activity.RECENCY_DISTRIBUTION_SQL,
    "repeat_users": activity.REPEAT_USERS_SQL,
    "enrolment_status_mix": activity.ENROLMENT_STATUS_MIX_SQL,
    "course_completion_rates": activity.COURSE_COMPLETION_RATES_SQL,
    "course_rating_summary": activity.COURSE_RATING_SUMMARY_SQL,
    "asset_engagement": activity.ASSET_ENGAGEMENT_SQL,
    "top_courses_per_tenant": activity.TOP_COURSES_PER_TENANT_SQL,
    "latest_enrolments": activity.LATEST_ENROLMENTS_SQL,
    "user_language_conflicts": activity.USER_LANGUAGE_CONFLICTS_SQL,
    "language_mix_by_tenant": activity.LANGUAGE_MIX_BY_TENANT_SQL,
    "id_collisions": activity.ID_COLLISIONS_SQL,
    "user_activity_degrees": analytics.USER_ACTIVITY_DEGREES_SQL,
    "item_popularity_degrees": analytics.ITEM_POPULARITY_DEGREES_SQL,
    "tenant_behaviour": analytics.TENANT_BEHAVIOUR_SQL,
    "match_path_language_completions": analytics.MATCH_PATH_LANGUAGE_COMPLETIONS_SQL,
    "match_path_peer_helpers": analytics.MATCH_PATH_PEER_HELPERS_SQL,
    "course_transitions": learning.COURSE_TRANSITIONS_SQL,
    "learner_retention": learning.LEARNER_RETENTION_SQL,
    "cross_tenant_course_names": learning.SHARED_COURSE_NAMES_SQL,
    "recency_shift": recency_shift.RECENCY_SHIFT_SQL,
    "course_co_enrolment": analytics.COURSE_CO_ENROLMENT_SQL,
    "item_similarity_jaccard": analytics.ITEM_SIMILARITY_JACCARD_SQL,
    "recommend_courses": analytics.RECOMMEND_COURSES_SQL,
    "recommend_assets": analytics.RECOMMEND_ASSETS_SQL,
    "isolated_users": analytics.ISOLATED_USERS_SQL,
    "user_last_activity": analytics.USER_LAST_ACTIVITY_SQL,
    "stream_enrolment_upsert": activity.LATEST_ENROLMENTS_SQL,
    "stream_watch_edges": graph.EDGES_WATCHED_SQL,
    "stream_daily_views": activity.DAILY_VIEWS_SQL,
}

_CONNECTIONS = {}


def _con(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(folder)
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, dataset):
    folder = data(dataset)
    assert_same_rows(getattr(jobs, name)(spark, folder), _con(folder), CASES[name])
