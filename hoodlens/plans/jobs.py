"""One job per report, each run over a folder of landed tables.

Every job takes ``(spark, data_dir)``: it reads the tables it needs from
``data_dir`` with their declared schemas, runs the operators, performs the
job's side effects (publishing a table, writing a quarantine) through the
session's table store, and returns the result as a DataFrame.  Snapshot jobs
use the latest snapshot day in the data.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodlens import schemas
from hoodlens.operators import areas, categories, checkins, coverage, inspections, linking, listings, matching, profile, reactions, repair, walking
from hoodlens.plans import nightly
from hoodlens.session import publish_root, separate_session, state_root
from hoodlens.sinks import JdbcTables, ParquetTables, default_store
from hoodlens.sources import archives, feed, raw, tables
from hoodlens.streaming import checkin_hours, common, latest_grade, refresh

# Embedded in-process database used when no JDBC URL is configured for the session.
EMBEDDED_JDBC_URL = "jdbc:derby:memory:hoodlens;create=true"
EMBEDDED_JDBC_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def _business(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_business(spark, data_dir)


def _checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_checkin(spark, data_dir)


def _inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_inspection(spark, data_dir)


def _publish(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return default_store(spark).overwrite(name, df)


# Check-ins ---------------------------------------------------------------

def explode_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit token of every check-in chunk, with its parsed time."""
    return checkins.explode_checkins(_checkin(spark, data_dir))


def checkin_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visit, the previous visit of the same business and the gap in seconds."""
    return checkins.checkin_gaps(_checkin(spark, data_dir))


def checkin_gap_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: visits, first and last visit, and mean hours between visits."""
    return checkins.checkin_gap_totals(_checkin(spark, data_dir))


def bad_checkin_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected visit tokens, written to the ``checkin_token_quarantine`` table."""
    return _publish(spark, "checkin_token_quarantine",
                    checkins.bad_checkin_tokens(_checkin(spark, data_dir)))


def orphan_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlisted check-in ids, written to the ``orphan_checkin_quarantine`` table."""
    return _publish(spark, "orphan_checkin_quarantine",
                    checkins.orphan_checkins(_business(spark, data_dir), _checkin(spark, data_dir)))


def checkins_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each neighbourhood is busy: check-ins by ISO day of week and hour."""
    return checkins.checkins_by_hour(_business(spark, data_dir), _checkin(spark, data_dir))


def monthly_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins per business and calendar month."""
    return checkins.monthly_checkins(_checkin(spark, data_dir))


def checkin_activity_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active businesses, check-ins and covered time range per neighbourhood."""
    return checkins.checkin_activity_by_zip(_business(spark, data_dir), _checkin(spark, data_dir))


def frequent_checkin_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses drawing at least one percent of all check-ins."""
    return checkins.frequent_checkin_businesses(_checkin(spark, data_dir))


def approx_gap_quantiles_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile gap hours per neighbourhood."""
    return checkins.approx_gap_quantiles_by_zip(
        _business(spark, data_dir), _checkin(spark, data_dir))


def avg_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published ``avg_checkin`` (category-weighted, divided by 150)."""
    return _publish(spark, "avg_checkin",
                    checkins.avg_checkin(_business(spark, data_dir), _checkin(spark, data_dir)))


def avg_checkin_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hours between check-ins per neighbourhood, each business counted once."""
    return checkins.avg_checkin(_business(spark, data_dir), _checkin(spark, data_dir),
                                seconds_per_unit=3600, weight_by_categories=False)


def land_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single visits, landed in the ``visits`` table; chunks that it holds are not added again.

    Tokens that are no valid time go to the ``invalid_visits`` table.
    """
    store = _source_store(spark, "checkins", data_dir)
    visits, invalid = checkins.landed_visits(checkins.delivered_chunks(_checkin(spark, data_dir)))
    store.append_new("invalid_visits", invalid, "chunk")
    return store.append_new("visits", visits, "chunk").select("business_id", "checkin_time")


# Inspections --------------------------------------------------------------

def health_grade(spark: SparkSession, data_dir: str, ds: inspections.Day = None) -> DataFrame:
    """Published ``health_grade``: the latest snapshot unchanged."""
    return _publish(spark, "health_grade", inspections.health_grade(_inspection(spark, data_dir), ds))


def latest_permit_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each permit's row from the latest snapshot it appears in, with first and last day."""
    return inspections.latest_permit_state(_inspection(spark, data_dir))


def grade_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a permit's grade between consecutive days it appears in."""
    return inspections.grade_changes(_inspection(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permits added, removed or changed between the two latest snapshots."""
    return inspections.snapshot_diff(_inspection(spark, data_dir))


def permit_grade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each permit's unchanged inspection result."""
    return inspections.permit_grade_history(_inspection(spark, data_dir))


def grade_distribution_by_zip(spark: SparkSession, data_dir: str, ds: inspections.Day = None) -> DataFrame:
    """Permits per five-digit ZIP and grade in the latest snapshot."""
    return inspections.grade_distribution_by_zip(_inspection(spark, data_dir), ds)


def grade_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permits per grade on every snapshot day, a grade trend."""
    return inspections.grade_counts_by_day(_inspection(spark, data_dir))


def conform_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspection rows with declared column types and defaults."""
    return inspections.conform_inspection(_inspection(spark, data_dir))


def audit_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the declared inspection constraints per day and rule."""
    return inspections.audit_inspection(_inspection(spark, data_dir))


def load_inspections(spark: SparkSession, data_dir: str, ds: inspections.Day = None) -> DataFrame:
    """A day's permits that keep the declared constraints, written to ``restaurant_establishments``.

    The others go to ``restaurant_establishments_quarantine`` with the rules they break.
    """
    accepted, rejected = inspections.load_inspections(_inspection(spark, data_dir), ds)
    # JDBC databases have no column type for lists, so this table is always Parquet.
    ParquetTables(publish_root(spark)).overwrite("restaurant_establishments_quarantine", rejected)
    return _publish(spark, "restaurant_establishments", accepted)


# Matching -----------------------------------------------------------------

def grade_review(spark: SparkSession, data_dir: str, ds: inspections.Day = None) -> DataFrame:
    """Published ``grade_review`` for the latest snapshot."""
    return _publish(spark, "grade_review",
                    matching.grade_review(_business(spark, data_dir), _inspection(spark, data_dir), ds))


def grade_review_strict(spark: SparkSession, data_dir: str, ds: inspections.Day = None) -> DataFrame:
    """Business-to-grade pairs matched on name, five-digit ZIP and street address."""
    return matching.grade_review(
        _business(spark, data_dir), _inspection(spark, data_dir), ds, strict=True)


def grade_review_unmatched(spark: SparkSession, data_dir: str, ds: inspections.Day = None) -> DataFrame:
    """Business-to-grade pairs, keeping Nevada businesses without a permit."""
    return matching.grade_review(
        _business(spark, data_dir), _inspection(spark, data_dir), ds, keep_unmatched=True)


def _source_store(spark: SparkSession, job: str, data_dir: str) -> ParquetTables:
    """A day-partitioned store kept per landing folder, so days from different
    inputs never mix in one table."""
    return ParquetTables(posixpath.join(publish_root(spark), job, common.source_key(data_dir)))


def grade_review_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs for every day, written partitioned by day (a rerun replaces only its days)."""
    store = _source_store(spark, "backfill", data_dir)
    business, inspection = _business(spark, data_dir), _inspection(spark, data_dir)
    pairs = matching.pairs_by_day(business, inspection)
    return store.overwrite_partitions(
        "grade_review_backfill", matching.grade_review_backfill(business, inspection, sum(pairs.values())),
        "ds", days=[r.ds for r in inspection.select("ds").distinct().collect()], filled=set(pairs)
    ).select("ds", *matching.REVIEW_COLUMNS)


def orphan_permits(spark: SparkSession, data_dir: str, ds: inspections.Day = None) -> DataFrame:
    """Permits of the latest snapshot that no Nevada business matches strictly."""
    return matching.orphan_permits(_business(spark, data_dir), _inspection(spark, data_dir), ds)


def unmatched_restaurants(spark: SparkSession, data_dir: str, ds: inspections.Day = None) -> DataFrame:
    """Nevada restaurants without a strictly matching permit."""
    return matching.unmatched_restaurants(_business(spark, data_dir), _inspection(spark, data_dir), ds)


def demerits_by_category(spark: SparkSession, data_dir: str, ds: inspections.Day = None) -> DataFrame:
    """Matched businesses and permits and mean demerits per category label."""
    return matching.demerits_by_category(_business(spark, data_dir), _inspection(spark, data_dir), ds)


def stars_demerits_correlation(spark: SparkSession, data_dir: str, ds: inspections.Day = None) -> DataFrame:
    """Per city, the correlation of star ratings with inspection demerits."""
    return matching.stars_demerits_correlation(
        _business(spark, data_dir), _inspection(spark, data_dir), ds)


def chain_collisions(spark: SparkSession, data_dir: str, ds: inspections.Day = None) -> DataFrame:
    """Nevada name-and-ZIP groups with several businesses, and their graded permits."""
    return matching.chain_collisions(_business(spark, data_dir), _inspection(spark, data_dir), ds)


def match_clusters(spark: SparkSession, data_dir: str, ds: inspections.Day = None) -> DataFrame:
    """Businesses and permits grouped into clusters of the name-and-ZIP match."""
    return matching.match_clusters(_business(spark, data_dir), _inspection(spark, data_dir), ds)


def rating_by_grade(spark: SparkSession, data_dir: str, ds: inspections.Day = None) -> DataFrame:
    """Matches, mean stars and mean demerits per inspection grade."""
    return matching.rating_by_grade(
        matching.grade_review(_business(spark, data_dir), _inspection(spark, data_dir), ds))


def neighborhood_profile(spark: SparkSession, data_dir: str, ds: inspections.Day = None) -> DataFrame:
    """One profile row per Nevada neighbourhood for comparing areas."""
    return profile.neighborhood_profile(_business(spark, data_dir), _checkin(spark, data_dir),
                                        _inspection(spark, data_dir), ds)


def health_grade_conformed(spark: SparkSession, data_dir: str, ds: inspections.Day = None) -> DataFrame:
    """The latest snapshot with declared column types and defaults."""
    return inspections.health_grade_conformed(_inspection(spark, data_dir), ds)


def permit_match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per permit and day, how many Nevada businesses the name-and-ZIP match pairs it with."""
    return matching.permit_match_history(_business(spark, data_dir), _inspection(spark, data_dir))


def grade_trend_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly matched graded permits per neighbourhood, day and grade, a grade trend."""
    return profile.grade_trend_by_neighbourhood(
        _business(spark, data_dir), _inspection(spark, data_dir))


def checkin_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category label's share of its neighbourhood's check-ins."""
    return profile.checkin_share_by_category(_business(spark, data_dir), _checkin(spark, data_dir))


def neighborhood_profile_all_states(spark: SparkSession, data_dir: str, ds: inspections.Day = None) -> DataFrame:
    """The neighbourhood profile for every state at once."""
    return profile.neighborhood_profile(_business(spark, data_dir), _checkin(spark, data_dir),
                                        _inspection(spark, data_dir), ds, state=None)


def grade_mix_by_neighbourhood(spark: SparkSession, data_dir: str, ds: inspections.Day = None) -> DataFrame:
    """Strictly matched graded permits per neighbourhood and grade."""
    return profile.grade_mix_by_neighbourhood(
        _business(spark, data_dir), _inspection(spark, data_dir), ds)


def category_mix_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses and mean stars per neighbourhood and category label (tree-map leaves)."""
    return profile.category_mix_by_neighbourhood(_business(spark, data_dir))


def monthly_checkins_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins and active businesses per neighbourhood and month."""
    return profile.monthly_checkins_by_neighbourhood(
        _business(spark, data_dir), _checkin(spark, data_dir))


def neighborhood_tree_map(spark: SparkSession, data_dir: str, ds: inspections.Day = None) -> DataFrame:
    """Nevada's cities, postal codes and labels as nested nodes with their businesses and inspections."""
    return areas.neighborhood_tree_map(_business(spark, data_dir), _inspection(spark, data_dir), ds)


def rank_neighborhoods(spark: SparkSession, data_dir: str, ds: inspections.Day = None,
                       weights: dict[str, int] | None = None) -> DataFrame:
    """Nevada neighbourhoods ranked by their places to go, ratings and inspections."""
    return areas.rank_neighborhoods(_business(spark, data_dir), _inspection(spark, data_dir), ds, weights)


def similar_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every area, the three Nevada postal codes with the most similar mix of businesses."""
    return areas.similar_neighborhoods(_business(spark, data_dir))


def link_permits_to_listings(spark: SparkSession, data_dir: str, ds: inspections.Day = None) -> DataFrame:
    """The listed business behind each permit, allowing for misspelt names and other suites."""
    return linking.link_permits_to_listings(_business(spark, data_dir), _inspection(spark, data_dir), ds)


def walking_distance_map(spark: SparkSession, data_dir: str, ds: inspections.Day = None) -> DataFrame:
    """Businesses and inspections within a kilometre of each spot on a map of Nevada."""
    return walking.walking_distance_map(_business(spark, data_dir), _inspection(spark, data_dir), ds)


def visits_around_inspections(spark: SparkSession, data_dir: str, ds: inspections.Day = None) -> DataFrame:
    """Visits in the four weeks before and after inspections, by the grade they gave."""
    return reactions.visits_around_inspections(_business(spark, data_dir), _checkin(spark, data_dir),
                                               _inspection(spark, data_dir), ds)


# Listings -----------------------------------------------------------------

def business_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published ``business_agg`` per location and category token."""
    return _publish(spark, "business_agg", categories.business_agg(_business(spark, data_dir)))


def permits_and_listings_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed businesses and currently permitted establishments per ZIP, in SQL over views."""
    own = separate_session(spark)
    raw.register_views(own, {"business": _business(own, data_dir), "inspection": _inspection(own, data_dir)})
    return own.sql(coverage.PERMITS_AND_LISTINGS_BY_ZIP)


def sql_over_views(spark: SparkSession, data_dir: str, ds: inspections.Day = None,
                   sql: str = coverage.NEVADA_CITIES) -> DataFrame:
    """The result of a SQL text over the views business, checkin and restaurant; by default Nevada's cities.

    ``checkin`` has one row per visit (``business_id``, ``checkin_time``) and ``restaurant``
    the inspection rows of day ``ds``.  The views are in a session of their own, so those
    of ``spark`` stay as they are.
    """
    own = separate_session(spark)
    raw.register_views(own, {
        "business": _business(own, data_dir), "checkin": checkins.visit_times(_checkin(own, data_dir)),
        "restaurant": inspections.snapshot(_inspection(own, data_dir), ds)})
    return own.sql(sql)


def business_agg_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-location category aggregate over trimmed, merged labels."""
    return categories.business_agg(_business(spark, data_dir), clean_categories=True)


def business_agg_all_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-location category aggregate keeping businesses without categories."""
    return categories.business_agg(_business(spark, data_dir), keep_uncategorized=True)


def business_agg_by_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category aggregate per ZIP instead of per location."""
    return categories.business_agg(_business(spark, data_dir), grain="postal_code")


def business_agg_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category aggregate per city."""
    return categories.business_agg(_business(spark, data_dir), grain="city")


def explode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per business row and category token."""
    return categories.explode_categories(_business(spark, data_dir))


def distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business once."""
    return categories.distinct_listings(_business(spark, data_dir))


def category_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category labels written in several ways, with their businesses."""
    return categories.category_label_variants(_business(spark, data_dir))


def top_categories_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most common category labels in each city."""
    return categories.top_categories_by_city(_business(spark, data_dir))


def approx_distinct_businesses_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct businesses per category label."""
    return categories.approx_distinct_businesses_by_category(_business(spark, data_dir))


def top_rated_by_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-rated businesses in each postal code."""
    return listings.top_rated_by_postal_code(_business(spark, data_dir))


def weighted_stars_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-weighted mean stars per neighbourhood."""
    return listings.weighted_stars_by_zip(_business(spark, data_dir))


def business_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows breaking each format rule, as a quality gate."""
    return listings.business_validation(_business(spark, data_dir))


def land_business_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed rows written to ``business_feed_landed``; bad lines to a quarantine."""
    accepted, rejected = feed.land_business_feed(tables.read_business_feed(spark, data_dir))
    store = default_store(spark)
    store.overwrite("business_feed_quarantine", rejected)
    return store.overwrite("business_feed_landed", accepted)


def feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and changed businesses in the landed feed relative to the listing."""
    accepted, _ = feed.land_business_feed(tables.read_business_feed(spark, data_dir))
    return listings.feed_changes(accepted, _business(spark, data_dir))


def merge_business_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing brought up to date with the landed feed, written to ``business_merged``."""
    accepted, _ = feed.land_business_feed(tables.read_business_feed(spark, data_dir))
    return _publish(spark, "business_merged", listings.merge_feed(_business(spark, data_dir), accepted))


def repair_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing with missing cities, states and postal codes filled in, written to ``business_repaired``."""
    return _publish(spark, "business_repaired", repair.repair_locations(_business(spark, data_dir)))


# Archives, snapshots and publishing ---------------------------------------

def archive_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per night: archives delivered, delivered again, missing, or holding another day's file."""
    return archives.delivery_report(tables.read_inspection_archive(spark, data_dir))


def read_inspection_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishment records of every nightly archive."""
    return archives.read_inspection_archives(tables.read_inspection_archive(spark, data_dir))


def store_inspection_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-partitioned snapshot table rebuilt from the distinct archives."""
    delivered = tables.read_inspection_archive(spark, data_dir)
    records = archives.read_inspection_archives(archives.distinct_archives(delivered))
    store = _source_store(spark, "snapshots", data_dir)
    stored = store.overwrite_partitions(
        "inspection_snapshots", records.select(*schemas.INSPECTION_COLUMNS, "ds"), "ds",
        days=[r.ds for r in delivered.select("ds").distinct().collect()])
    return stored.select(*schemas.INSPECTION_COLUMNS, "ds")


def publish_all(spark: SparkSession, data_dir: str, ds: inspections.Day = None) -> DataFrame:
    """The nightly entry point for a snapshot day, by default the latest."""
    return nightly.publish_all(spark, _business(spark, data_dir), _checkin(spark, data_dir),
                               _inspection(spark, data_dir), default_store(spark), ds)


def publish_from_deliveries(spark: SparkSession, data_dir: str, ds: inspections.Day = None) -> DataFrame:
    """The whole nightly run from the deliveries: feed, archives, then all tables; returns the profiles.

    The feed is landed and merged into the listing, the archives update the stored
    snapshots, and from both the four nightly outputs and the neighbourhood profile are
    computed for day ``ds``, by default the latest stored, before any table is replaced.
    """
    listing = _publish(spark, "business_merged",
                       listings.merge_feed(_business(spark, data_dir), land_business_feed(spark, data_dir)))
    snapshots, visits = store_inspection_snapshots(spark, data_dir), _checkin(spark, data_dir)
    day = inspections.resolve_day(snapshots, ds)
    outputs = nightly.nightly_outputs(listing, visits, snapshots, day)
    outputs["neighborhood_profile"] = found = profile.neighborhood_profile(listing, visits, snapshots, day)
    store = default_store(spark)
    nightly.publish(spark, outputs, store)
    return store.read(spark, "neighborhood_profile").select(*found.columns)


def publish_files(spark: SparkSession, data_dir: str, ds: inspections.Day = None,
                  folder: str | None = None) -> DataFrame:
    """The four nightly outputs as Parquet folders, by default under ``<publish dir>/files``."""
    store = ParquetTables(folder or posixpath.join(publish_root(spark), "files"))
    return nightly.publish_all(spark, _business(spark, data_dir), _checkin(spark, data_dir),
                               _inspection(spark, data_dir), store, ds)


def jdbc_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """``business_agg`` written over JDBC and read back.

    Uses the session's configured database when there is one; otherwise an
    embedded in-memory database that only this process can see.
    """
    store = default_store(spark)
    if not isinstance(store, JdbcTables):
        store = JdbcTables(EMBEDDED_JDBC_URL, {"driver": EMBEDDED_JDBC_DRIVER})
    result = categories.business_agg(_business(spark, data_dir))
    return store.overwrite("business_agg", result).select(
        *[F.col(c) for c in schemas.BUSINESS_AGG.fieldNames()])


# Streaming ------------------------------------------------------------------

def _stream_folders(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """(output folder, checkpoint) of a streaming job over ``source``.

    The checkpoint is keyed by the source and the output folder together, so a
    checkpoint is only ever resumed against the output it produced.
    """
    out_dir = posixpath.join(publish_root(spark), job, common.source_key(source))
    generation = common.output_generation(spark, out_dir)
    return out_dir, posixpath.join(state_root(spark), job, common.source_key(source + out_dir),
                                   generation)


def latest_grade_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest result per permit, maintained by a stream over the inspection snapshots."""
    source = tables.table_path(data_dir, "inspection")
    out_dir, checkpoint = _stream_folders(spark, "latest_grade_stream", source)
    store = ParquetTables(out_dir)
    stream = common.read_parquet_stream(spark, source, schemas.INSPECTION)
    common.run_available(latest_grade.start_latest_grade(stream, store, "latest_grade", checkpoint),
                         checkpoint)
    return store.read(spark, "latest_grade").select("permit_number", *latest_grade.LATEST_COLUMNS)


def avg_checkin_hours_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhood check-in hours, maintained by a stream over the check-in chunks."""
    source = tables.table_path(data_dir, "checkin")
    out_dir, checkpoint = _stream_folders(spark, "avg_checkin_hours_stream", source)
    store = ParquetTables(out_dir)
    stream = common.read_parquet_stream(spark, source, schemas.CHECKIN)
    writer = checkin_hours.start_checkin_hours(stream, _business(spark, data_dir), store,
                                               "avg_checkin_hours")
    common.run_available(writer, checkpoint)
    return store.read(spark, "avg_checkin_hours").select(
        "city", "state", "postal_code", "avg_hour")


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the newest day's snapshot as inspection archives arrive; returns health_grade."""
    source = tables.table_path(data_dir, "inspection_archive")
    key = common.source_key(source + publish_root(spark))
    published, state_tables, checkpoint = refresh.refresh_folders(
        publish_root(spark), state_root(spark), key)
    generation = common.output_generation(spark, published)
    state_tables = posixpath.join(state_tables, generation)
    checkpoint = posixpath.join(checkpoint, generation)
    job = refresh.NightlyRefresh(_business(spark, data_dir), ParquetTables(state_tables),
                                 ParquetTables(published))
    stream = common.read_parquet_stream(spark, source, schemas.INSPECTION_ARCHIVE)
    common.run_available(refresh.refresh_writer(stream, job), checkpoint)
    return ParquetTables(published).read(spark, "health_grade").select(*schemas.INSPECTION_COLUMNS)
