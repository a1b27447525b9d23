"""Runnable jobs: each takes a session and the folder holding the exports and returns a DataFrame.

These wire ``coursegraph.sources`` to the plans. The scoring clock defaults to
the export snapshot's clock; pass ``as_of`` for a run at another time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegraph.functions.recency import EXPORT_CLOCK
from coursegraph.plans import activity, analytics, backtest, deliveries, graph, learning, materialize, models, quality, stored_models
from coursegraph.plans import recency_shift as shifts
from coursegraph.session import fresh_dir, prepare_session
from coursegraph.sources import catalog, sinks
from coursegraph.streaming import daily_views, enrolment_state, watch_edges
from coursegraph.sources.tables import SOURCE_KINDS, TENANT, Exports


def exports(spark: SparkSession, root: str) -> Exports:
    prepare_session(spark)
    return Exports(spark, root)


def _stored(spark: SparkSession, name: str, df: DataFrame, partition_by: str | None = TENANT) -> DataFrame:
    return sinks.write_table(df, fresh_dir(spark, name), partition_by)


# --- conformed models ---------------------------------------------------------------------------


def user_user_details(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """Conformed users with a registration-recency score, stored as a table partitioned by tenant."""
    return _stored(spark, "user_user_details", models.user_user_details(exports(spark, root).get("core_user"), as_of))


def user_user_details_legacy(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """Conformed users scored the original way (seconds divided by 1000)."""
    return models.user_user_details(exports(spark, root).get("core_user"), as_of, legacy_scale=True)


def user_user_language(spark: SparkSession, root: str) -> DataFrame:
    """Conformed interface languages of users, stored as a table partitioned by tenant."""
    return _stored(spark, "user_user_language", models.user_user_language(exports(spark, root).get("core_setting_user")))


def course_content_details(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """Conformed course catalogue, stored as a table partitioned by tenant."""
    return _stored(spark, "course_content_details", models.course_content_details(exports(spark, root).get("learning_course"), as_of))


def asset_content_details(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """Conformed typed assets, stored as a table partitioned by tenant."""
    return _stored(spark, "asset_content_details", models.asset_content_details(exports(spark, root).get("app7020_content"), as_of))


def course_content_history(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """Enrolments of repeat learners, counted within each tenant, defined as a view."""
    return sinks.define_view(models.course_content_history(exports(spark, root).get("learning_courseuser"), as_of, "tenant"), "course_content_history")


def course_content_history_global(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """Enrolments of repeat learners, counted on the user id across tenants."""
    return models.course_content_history(exports(spark, root).get("learning_courseuser"), as_of, "global")


def asset_content_history(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """Asset views of repeat viewers, counted within each tenant, defined as a view."""
    return sinks.define_view(models.asset_content_history(exports(spark, root).get("app7020_content_history"), as_of, "tenant"), "asset_content_history")


def asset_content_history_global(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """Asset views of repeat viewers, counted on the user id across tenants."""
    return models.asset_content_history(exports(spark, root).get("app7020_content_history"), as_of, "global")


def course_rating(spark: SparkSession, root: str) -> DataFrame:
    """Conformed course ratings, defined as a view."""
    return sinks.define_view(models.course_rating(exports(spark, root).get("learning_course_rating_vote")), "course_rating")


def asset_rating(spark: SparkSession, root: str) -> DataFrame:
    """Conformed asset ratings, defined as a view."""
    return sinks.define_view(models.asset_rating(exports(spark, root).get("app7020_content_rating")), "asset_rating")


# --- reports over models and exports --------------------------------------------------------------


def repeat_learner_recency(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """How recent the course activity of each tenant's repeat learners is: rows by tenant and recency."""
    return activity.recency_counts(course_content_history(spark, root, as_of)).select(TENANT, "recency", "n_rows")


def recency_distribution(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """Rows of every scored model by tenant and recency score."""
    src = exports(spark, root)
    scored = {
        "user_user_details": models.user_user_details(src.get("core_user"), as_of),
        "course_content_details": models.course_content_details(src.get("learning_course"), as_of),
        "asset_content_details": models.asset_content_details(src.get("app7020_content"), as_of),
        "course_content_history": models.course_content_history(src.get("learning_courseuser"), as_of),
        "asset_content_history": models.asset_content_history(src.get("app7020_content_history"), as_of),
    }
    return activity.recency_distribution(scored)


def repeat_users(spark: SparkSession, root: str) -> DataFrame:
    """Users with two or more distinct enrolment rows or view rows in their tenant."""
    src = exports(spark, root)
    return activity.repeat_users(src.get("learning_courseuser"), src.get("app7020_content_history"))


def enrolment_status_mix(spark: SparkSession, root: str) -> DataFrame:
    """Enrolment rows by tenant and status code."""
    return activity.enrolment_status_mix(exports(spark, root).table("learning_courseuser"))


def course_completion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Learners and completers of every enrolled course."""
    return activity.course_completion_rates(exports(spark, root).table("learning_courseuser"))


def course_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Valid and invalid votes and the mean rating per course."""
    return activity.course_rating_summary(exports(spark, root).table("learning_course_rating_vote"))


def asset_engagement(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """Views, viewers and last view per asset."""
    return activity.asset_engagement(exports(spark, root).table("app7020_content_history"), as_of)


def top_courses_per_tenant(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each tenant's most-attended catalogue courses."""
    src = exports(spark, root)
    return activity.top_courses_per_tenant(src.table("learning_course"), src.table("learning_courseuser"), k)


def latest_enrolments(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Current state per tenant, user and course (latest update wins), stored as a table partitioned by tenant."""
    state = activity.latest_enrolments(exports(spark, root).table("learning_courseuser"))
    return sinks.write_table(state, out_dir or fresh_dir(spark, "latest-enrolments"), partition_by=TENANT)


def user_language_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Users with more than one interface language."""
    return activity.user_language_conflicts(user_user_language(spark, root))


def language_mix_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Users per language per tenant and their share."""
    return activity.language_mix_by_tenant(user_user_language(spark, root))


def id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """How often user, course and asset ids are shared between tenants."""
    src = exports(spark, root)
    return activity.id_collisions(
        {
            "user": src.table("core_user").select(TENANT, F.col("idst").alias("id")),
            "course": src.table("learning_course").select(TENANT, F.col("idCourse").alias("id")),
            "asset": src.table("app7020_content").select(TENANT, F.col("id").alias("id")),
        }
    )


def course_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Courses that learners complete next after each course."""
    return learning.course_transitions(exports(spark, root).table("learning_courseuser"))


def learner_retention(spark: SparkSession, root: str) -> DataFrame:
    """Users of each registration month who are still active some months later."""
    src = exports(spark, root)
    users = graph.nodes_user(models.user_user_details(src.get("core_user")))
    return learning.learner_retention(users, src.table("learning_courseuser"), src.table("app7020_content_history"))


def cross_tenant_course_names(spark: SparkSession, root: str) -> DataFrame:
    """Courses of different tenants with the same name, to judge whether a shared catalogue could replace their ids."""
    return learning.shared_course_names(exports(spark, root).table("learning_course"))


def recency_shift(spark: SparkSession, root: str, first="2024-01-31 00:00:00", second=EXPORT_CLOCK) -> DataFrame:
    """Nodes and edges whose recency changes between two clocks."""
    return shifts.recency_shift(exports(spark, root), first, second)


# --- successive deliveries --------------------------------------------------------------------------


def _archive(spark: SparkSession, root: str) -> DataFrame:
    return prepare_session(spark).read.parquet(f"{root.rstrip('/')}/export_archive.parquet")


def replay_graph_deliveries(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Edges that each delivery adds to, removes from and keeps in its tenant's graph.

    Give ``state_dir`` to keep the tenants' current graphs: the next run then takes up new deliveries only.
    """
    return deliveries.replay(_archive(spark, root), exports(spark, root).tenants(), state_dir or fresh_dir(spark, "deliveries"))


def tenant_check_trend(spark: SparkSession, root: str) -> DataFrame:
    """Failures of all declared rules in every delivery, compared with the tenant's delivery before."""
    return deliveries.check_trend(_archive(spark, root))


# --- knowledge graph --------------------------------------------------------------------------------


def conformed_models(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> dict[str, DataFrame]:
    """The eight models of one run (tenant scope) as lazy DataFrames."""
    return models.build_models(exports(spark, root), as_of)


def knowledge_graph(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> graph.Graph:
    """Nodes, edges and rejects built lazily from the exports."""
    src = exports(spark, root)
    return graph.build_graph(models.build_models(src, as_of), src.tenants())


def nodes_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer nodes, one per listed tenant."""
    return graph.nodes_customer(exports(spark, root).tenants())


def nodes_user(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """User nodes, one per tenant and user id."""
    return graph.nodes_user(user_user_details(spark, root, as_of))


def nodes_language(spark: SparkSession, root: str) -> DataFrame:
    """Language nodes shared by all tenants."""
    return graph.nodes_language(user_user_language(spark, root))


def nodes_course(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """Course nodes, one per tenant and course id."""
    return graph.nodes_course(course_content_details(spark, root, as_of))


def nodes_asset(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """Asset nodes, one per tenant and asset id."""
    return graph.nodes_asset(asset_content_details(spark, root, as_of))


def _edges(spark: SparkSession, root: str, target: str, as_of=EXPORT_CLOCK) -> DataFrame:
    src = exports(spark, root)
    built = models.build_models(src, as_of)
    return graph.edge_set(built, graph.build_nodes(built, src.tenants()), target)


def edges_works_at(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """WORKS_AT edges from users to their tenant's customer node."""
    return _edges(spark, root, "WORKS_AT", as_of)


def edges_speaks(spark: SparkSession, root: str) -> DataFrame:
    """SPEAKS edges from users to language nodes."""
    return _edges(spark, root, "SPEAKS")


def edges_enrolled(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """IS_ENROLLED edges from repeat learners to courses."""
    return _edges(spark, root, "IS_ENROLLED", as_of)


def edges_watched(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """HAS_WATCHED edges from repeat viewers to assets, one per recency bucket."""
    return _edges(spark, root, "HAS_WATCHED", as_of)


def edges_rated_course(spark: SparkSession, root: str) -> DataFrame:
    """HAS_RATED edges from users to courses, one per distinct rating."""
    return _edges(spark, root, "HAS_RATED_COURSE")


def edges_rated_asset(spark: SparkSession, root: str) -> DataFrame:
    """HAS_RATED edges from users to assets, one per distinct rating."""
    return _edges(spark, root, "HAS_RATED_ASSET")


def edges_works_at_global(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """WORKS_AT edges matched on the user id alone across tenants."""
    src = exports(spark, root)
    details = models.user_user_details(src.get("core_user"), as_of)
    return graph.edges_works_at_global(details, graph.nodes_user(details), graph.nodes_customer(src.tenants()))


def edges_rated_course_global(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """HAS_RATED course edges matched on user and course ids alone across tenants."""
    src = exports(spark, root)
    users = graph.nodes_user(models.user_user_details(src.get("core_user"), as_of))
    courses = graph.nodes_course(models.course_content_details(src.get("learning_course"), as_of))
    return graph.edges_rated_course_global(models.course_rating(src.get("learning_course_rating_vote")), users, courses)


def graph_vertices(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """All nodes with label and tenant."""
    return graph.vertices(knowledge_graph(spark, root, as_of).nodes)


def graph_edges(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """All edges with type and properties."""
    return graph.all_edges(knowledge_graph(spark, root, as_of).edges)


def graph_rejects(spark: SparkSession, root: str, as_of=EXPORT_CLOCK, out_dir: str | None = None) -> DataFrame:
    """Model rows that became no node or edge, with the reason; a table that the graph load writes beside nodes and edges."""
    src = exports(spark, root)
    tables, _ = materialize.load_knowledge_graph(models.build_models(src, as_of), src.tenants(), out_dir or fresh_dir(spark, "graph"))
    return tables["rejects"]


# --- data checks ------------------------------------------------------------------------------------


def _sources(spark: SparkSession, root: str) -> dict[str, DataFrame | None]:
    src = exports(spark, root)
    return {kind: src.get(kind) for kind in SOURCE_KINDS}


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of declared unique columns."""
    return quality.check_unique(_sources(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of declared not-null columns."""
    return quality.check_not_null(_sources(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Undeclared codes in coded columns."""
    return quality.check_accepted_values(_sources(spark, root))


def check_unique_composite(spark: SparkSession, root: str) -> DataFrame:
    """Repeated composite keys per tenant and table."""
    return quality.check_unique_composite(_sources(spark, root))


def check_source_quality(spark: SparkSession, root: str) -> DataFrame:
    """All 44 rules per tenant with failures and status."""
    return quality.check_source_quality(_sources(spark, root), exports(spark, root).tenants())


# --- graph queries -------------------------------------------------------------------------------------


class _GraphParts:
    """Models, nodes and keyed edge rows of one run, built lazily and shared by a query."""

    def __init__(self, spark: SparkSession, root: str, as_of=EXPORT_CLOCK):
        self.src = exports(spark, root)
        self.models = models.build_models(self.src, as_of)
        self.nodes = graph.build_nodes(self.models, self.src.tenants())

    def keyed(self, target: str) -> DataFrame:
        return graph.keyed_edge_set(self.models, self.nodes, target)

    def edges(self, target: str) -> DataFrame:
        return graph.edge_set(self.models, self.nodes, target)


def user_activity_degrees(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """HAS_WATCHED edges and distinct assets per User node."""
    parts = _GraphParts(spark, root, as_of)
    return analytics.user_activity_degrees(parts.nodes["User"], parts.keyed("HAS_WATCHED"))


def item_popularity_degrees(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """IS_ENROLLED edges and distinct learners per Course node."""
    parts = _GraphParts(spark, root, as_of)
    return analytics.item_popularity_degrees(parts.nodes["Course"], parts.keyed("IS_ENROLLED"))


def tenant_behaviour(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """Learning behaviour per tenant and overall."""
    parts = _GraphParts(spark, root, as_of)
    return analytics.tenant_behaviour(
        parts.nodes["User"], parts.keyed("IS_ENROLLED"), parts.keyed("HAS_WATCHED"),
        [parts.keyed("HAS_RATED_COURSE"), parts.keyed("HAS_RATED_ASSET")],
    )


def match_path_language_completions(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """Completed enrolments in a course whose language the learner speaks."""
    parts = _GraphParts(spark, root, as_of)
    return analytics.language_completions(
        parts.nodes["User"], parts.edges("SPEAKS"), parts.edges("IS_ENROLLED"), parts.nodes["Course"]
    )


def match_path_peer_helpers(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """For learners who suspended a course: colleagues who completed it and share a language with them."""
    parts = _GraphParts(spark, root, as_of)
    return analytics.peer_helpers(parts.keyed("IS_ENROLLED"), parts.keyed("SPEAKS"))


def course_co_enrolment(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """Pairs of courses sharing learners, per tenant."""
    return analytics.course_co_enrolment(_GraphParts(spark, root, as_of).keyed("IS_ENROLLED"))


def item_similarity_jaccard(spark: SparkSession, root: str, as_of=EXPORT_CLOCK, k: int = 10) -> DataFrame:
    """Most similar courses of each course by learner overlap."""
    return analytics.item_similarity_jaccard(_GraphParts(spark, root, as_of).keyed("IS_ENROLLED"), k)


def recommend_courses(spark: SparkSession, root: str, as_of=EXPORT_CLOCK, k: int = 10) -> DataFrame:
    """Course recommendations per learner from co-enrolment."""
    return analytics.recommend_courses(_GraphParts(spark, root, as_of).keyed("IS_ENROLLED"), k)


def recommend_assets(spark: SparkSession, root: str, as_of=EXPORT_CLOCK, k: int = 10) -> DataFrame:
    """Asset recommendations per viewer from co-viewing."""
    return analytics.recommend_assets(_GraphParts(spark, root, as_of).keyed("HAS_WATCHED"), k)


def recommendation_backtest(spark: SparkSession, root: str, cut_ms: int = 1698796800000, out_dir: str | None = None) -> DataFrame:
    """Would courses recommended before a date have been liked later: popularity, shared users and a learned ranker, per tenant."""
    ratings = prepare_session(spark).read.parquet(f"{root.rstrip('/')}/learning_course_feedback.parquet")
    return backtest.backtest(ratings, cut_ms, out_dir or fresh_dir(spark, "backtest"))


def isolated_users(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """User nodes with no learning activity edge."""
    parts = _GraphParts(spark, root, as_of)
    activity_edges = [parts.keyed(t) for t in ("IS_ENROLLED", "HAS_WATCHED", "HAS_RATED_COURSE", "HAS_RATED_ASSET")]
    return analytics.isolated_users(parts.nodes["User"], activity_edges)


def user_last_activity(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """Last enrolment update or view of every User node."""
    parts = _GraphParts(spark, root, as_of)
    return analytics.user_last_activity(
        parts.nodes["User"], parts.src.table("learning_courseuser"), parts.src.table("app7020_content_history"), as_of
    )


# --- runs that store their results ---------------------------------------------------------------------


def build_conformed_models(spark: SparkSession, root: str, as_of=EXPORT_CLOCK, out_dir: str | None = None) -> DataFrame:
    """Build the eight models at one clock (detail tables written by tenant, interaction views); rows per model and tenant."""
    out_dir = out_dir or fresh_dir(spark, "models")
    _, counts = materialize.build_conformed_models(exports(spark, root), out_dir, as_of)
    return counts


def load_knowledge_graph(spark: SparkSession, root: str, as_of=EXPORT_CLOCK, out_dir: str | None = None) -> DataFrame:
    """Build the models, then write node, edge and reject tables; incoming, written and rejected rows per target."""
    src = exports(spark, root)
    out_dir = out_dir or fresh_dir(spark, "graph")
    _, report = materialize.load_knowledge_graph(models.build_models(src, as_of), src.tenants(), out_dir)
    return report


def load_stored_graph(spark: SparkSession, root: str, database: str, as_of=EXPORT_CLOCK, out_dir: str | None = None) -> DataFrame:
    """Load the graph from the models that an earlier run stored in ``database``; rows per target and recency.

    Only the tenant list is read from ``root``. Stops before writing anything if the database or a model is missing.
    """
    src = exports(spark, root)
    tables, _ = materialize.load_knowledge_graph(
        stored_models.read_models(spark, database, as_of), src.tenants(), out_dir or fresh_dir(spark, "graph"))
    return stored_models.recency_of_targets(tables)


def load_from_stored_models(spark: SparkSession, root: str, database: str = "conformed_models", stored_as_of="2024-01-01 00:00:00",
                            as_of=EXPORT_CLOCK) -> DataFrame:
    """Store the models at one clock, then load the graph from their names at a later one; rows per target and recency.

    Users, courses and assets keep the recency of the first clock; enrolments and views get that of the second.
    """
    stored_models.store_models(exports(spark, root), database, fresh_dir(spark, "stored-models"), stored_as_of)
    return load_stored_graph(spark, root, database, as_of)


def load_tenant_folders(spark: SparkSession, folders: dict[str, str], tenants: DataFrame, as_of=EXPORT_CLOCK, env: str = "dev",
                        out_dir: str | None = None) -> DataFrame:
    """From one export folder per tenant to registered tables, models and the graph; what became of each tenant's exports.

    ``folders`` maps each tenant's name to its folder, which holds one Parquet table
    per export kind, partitioned or not. Absent tables are skipped; a table that
    cannot be read stops the load.
    """
    src = Exports(prepare_session(spark), folders=folders, tenants=tenants)
    registered = catalog.register_exports(src, env)
    tables, _ = materialize.load_knowledge_graph(models.build_models(src, as_of), tenants, out_dir or fresh_dir(spark, "graph"))
    return materialize.rows_per_tenant(tables, {t: sum(e.tenant == t for e in registered) for t in folders})


def register_tenant_tables(spark: SparkSession, root: str, env: str = "dev") -> DataFrame:
    """Register each tenant's export of each kind as a catalog table; rows and columns per table."""
    return catalog.register_tenant_tables(exports(spark, root), env)


def export_graph_batches(spark: SparkSession, root: str, as_of=EXPORT_CLOCK, out_dir: str | None = None,
                         writer=None, batch_rows: int = 200) -> DataFrame:
    """Load the graph, then deliver every node and edge table in bounded batches to ``writer``.

    Without a writer, batches go to JSON-lines files under ``out_dir``.
    """
    src = exports(spark, root)
    out_dir = out_dir or fresh_dir(spark, "export")
    tables, _ = materialize.load_knowledge_graph(models.build_models(src, as_of), src.tenants(), f"{out_dir}/graph")
    writer = writer or sinks.JsonLinesWriter(f"{out_dir}/batches")
    return materialize.export_graph(tables, writer, f"{out_dir}/stats", batch_rows)


# --- streams ---------------------------------------------------------------------------------------------


def stream_daily_views(spark: SparkSession, root: str, out_dir: str | None = None, checkpoint: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily views and viewers per tenant, maintained from the view files arriving under ``root``."""
    prepare_session(spark)
    return daily_views.maintain_daily_views(
        spark, root, out_dir or fresh_dir(spark, "daily-views"), checkpoint or fresh_dir(spark, "daily-views-checkpoint"),
        max_files_per_trigger,
    )


def stream_enrolment_upsert(spark: SparkSession, root: str, out_dir: str | None = None, checkpoint: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Current enrolment state, upserted from the enrolment files arriving under ``root``."""
    prepare_session(spark)
    return enrolment_state.upsert_enrolments(
        spark, root, out_dir or fresh_dir(spark, "enrolments"), checkpoint or fresh_dir(spark, "enrolments-checkpoint"),
        max_files_per_trigger,
    )


def stream_watch_edges(spark: SparkSession, root: str, as_of=EXPORT_CLOCK, out_dir: str | None = None,
                       checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """HAS_WATCHED edges, kept up to date from the view files arriving under ``root``."""
    return watch_edges.maintain_watch_edges(
        spark, root, exports(spark, root), out_dir or fresh_dir(spark, "watch-edges"),
        checkpoint or fresh_dir(spark, "watch-edges-checkpoint"), as_of, max_files_per_trigger,
    )


# --- whole-graph algorithms ---------------------------------------------------------------------------


def learner_components(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """Connected components of users and items linked by enrolments, views and ratings."""
    parts = _GraphParts(spark, root, as_of)
    edges = [parts.edges(t) for t in ("IS_ENROLLED", "HAS_WATCHED", "HAS_RATED_COURSE", "HAS_RATED_ASSET")]
    return analytics.learner_components(parts.nodes, edges)


def course_pagerank(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """PageRank of courses over the enrolment graph."""
    parts = _GraphParts(spark, root, as_of)
    return analytics.course_pagerank(parts.nodes, parts.edges("IS_ENROLLED"))


def community_labels(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """Communities of learners and items by label propagation over enrolments and views."""
    parts = _GraphParts(spark, root, as_of)
    return analytics.community_labels(parts.nodes, [parts.edges("IS_ENROLLED"), parts.edges("HAS_WATCHED")])


def approx_distinct_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct viewers per asset over the full view history."""
    return activity.approx_distinct_viewers(exports(spark, root).table("app7020_content_history"))


def approx_view_age_quantiles(spark: SparkSession, root: str, as_of=EXPORT_CLOCK) -> DataFrame:
    """Approximate median and 90th percentile view age per tenant."""
    from coursegraph.functions.recency import clock_seconds

    views = exports(spark, root).table("app7020_content_history")
    return activity.approx_view_age_quantiles(views, clock_seconds(as_of) * 1000)


def learned_rating_model(spark: SparkSession, root: str) -> DataFrame:
    """Train a rating model on ratings, enrolments and views; held-out error against the training mean."""
    from coursegraph.plans import rating_model

    src = exports(spark, root)
    return rating_model.evaluate(
        src.table("learning_course_rating_vote"), src.table("app7020_content_rating"),
        src.table("learning_courseuser"), src.table("app7020_content_history"),
    )
