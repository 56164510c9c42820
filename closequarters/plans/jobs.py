"""Runnable jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the Parquet tables
(position_reports, type_overrides, sea_areas, csv_lines) and returns a lazy
DataFrame. Jobs that persist tables write them to `output`, by default a new
folder under the shared checkpoint directory, and return what they read back.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closequarters.config import DEFAULT, Settings
from closequarters.functions.geo import utc_day, vessel_label
from closequarters.operators import (
    aftermath, cleaning, collision_course, convoys, pairing, reconstruction, risk, shared_ids, simplification, trips, validation,
)
from closequarters.plans import areas as area_plans
from closequarters.plans import charts
from closequarters.plans import incidents as incident_plans
from closequarters.plans import vessels
from closequarters.plans.storage import materialize, output_folder, replace_table, stage, write_checked
from closequarters.sources import report_files
from closequarters.sources.reports import parse_reports, unique_reports
from closequarters.sources.tables import read_table

FILE_KEYS = ("file_name", "line_no")
log = logging.getLogger(__name__)


def _reports(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return parse_reports(read_table(spark, folder, "position_reports"), read_table(spark, folder, "type_overrides"), settings)


def _tracks(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Track points with course change, which reads its input twice: the raw text is parsed once and written typed."""
    points = stage(cleaning.track_points(_reports(spark, folder, settings), settings), "track_points")
    return cleaning.course_change(points, settings)


def _verified(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return pairing.verified_encounters(_tracks(spark, folder, settings), settings)


def _per_pair(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return pairing.closest_per_pair(_verified(spark, folder, settings))


def _chosen(spark: SparkSession, folder: str, settings: Settings = DEFAULT):
    """Written tracks and the written closest encounter of every vessel pair."""
    tracks = stage(_tracks(spark, folder, settings), "tracks")
    return tracks, incident_plans.choose_encounters(pairing.verified_encounters(tracks, settings), settings, k=None)


def _excerpts(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    tracks, chosen = _chosen(spark, folder, settings)
    return reconstruction.encounter_tracks(tracks, chosen, settings)


def _merged(spark: SparkSession, folder: str, settings: Settings = DEFAULT):
    """The chosen encounters and their merged excerpts, written once, as later steps read them several times."""
    tracks, chosen = _chosen(spark, folder, settings)
    return chosen, materialize(reconstruction.merge_same_time(reconstruction.encounter_tracks(tracks, chosen, settings)))


# ---- typing and cleaning -------------------------------------------------------------------------

def parse_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed reports: one row per raw report."""
    return _reports(spark, folder)


def clean_tracks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Track points in the study box with resolved heading and course change."""
    return cleaning.public_tracks(_tracks(spark, folder))


def clean_tracks_radius_job(spark: SparkSession, folder: str) -> DataFrame:
    """Track points in the true 50 nm circle; course change over the circle's points."""
    return cleaning.public_tracks(_tracks(spark, folder, Settings(radius_geofence=True)))


def downsample_tracks_job(spark: SparkSession, folder: str) -> DataFrame:
    """One track point per vessel and minute, the earliest."""
    return cleaning.downsample_tracks(_tracks(spark, folder))


def simplify_tracks_job(spark: SparkSession, folder: str) -> DataFrame:
    """The track points that keep every other one within 50 m of its place."""
    points = cleaning.track_points(_reports(spark, folder))
    return simplification.simplify_tracks(points)


def course_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Track points with a course change of at least the sharp-turn threshold."""
    return cleaning.course_anomalies(_tracks(spark, folder), DEFAULT.pairing.sharp_turn_deg)


def vessel_kinematics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-vessel speed and course profile over the whole track."""
    return cleaning.vessel_kinematics(_tracks(spark, folder))


def vessel_roles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairing roles of every resolved vessel type."""
    return cleaning.vessel_roles(_reports(spark, folder))


def report_validation_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Verdict of every report: its parsed id and the first rule that it fails, or 'ok'.

    Writes three tables to `output`: `quarantine`, the rejected reports with their reason and all their raw values;
    `accepted`, the other reports, typed; and `tracks`, what cleaning makes of the accepted ones.
    """
    output = output_folder(spark, output, "validation")
    raw = read_table(spark, folder, "position_reports").withColumn("raw", F.struct("*"))
    judged = validation.judge_reports(parse_reports(raw, read_table(spark, folder, "type_overrides"), keep=["raw"]))
    rejected = judged.where("reason <> 'ok'").select("report_id", "mmsi", "reason", "raw")
    quarantine = write_checked(rejected, os.path.join(output, "quarantine"))
    accepted = write_checked(judged.where("reason = 'ok'").drop("raw"), os.path.join(output, "accepted"))
    write_checked(cleaning.public_tracks(cleaning.clean_tracks(accepted.drop("reason"))), os.path.join(output, "tracks"))
    return quarantine.drop("raw").unionByName(accepted.select("report_id", "mmsi", "reason"))


def rejected_report_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reports and distinct ids per validation outcome."""
    return validation.rejected_report_counts(validation.report_validation(_reports(spark, folder)))


# ---- pairing -------------------------------------------------------------------------------------

def proximity_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report pairs of two vessels in one minute inside the pair box."""
    return pairing.proximity_pairs(stage(_tracks(spark, folder), "tracks"))


def close_contacts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report pairs of any two vessels within hull clearance in one minute."""
    return pairing.close_contacts(stage(_tracks(spark, folder), "tracks"))


def encounter_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cargo/workboat report pairs passing box, minute, heading and speed tests."""
    return pairing.encounter_candidates(_tracks(spark, folder))


def verified_encounters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates within hull clearance, with sharp-turn flags."""
    return _verified(spark, folder)


def verified_encounters_symmetric_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verified encounters with a role test independent of id order."""
    return _verified(spark, folder, DEFAULT.with_pairing(symmetric_roles=True))


def verified_encounters_tolerant_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verified encounters that may pair reports of adjacent minutes."""
    return _verified(spark, folder, DEFAULT.with_pairing(bucket_tolerance=1))


def near_miss_all_headings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verified encounters without the heading band (overtaking and parallel too)."""
    return _verified(spark, folder, DEFAULT.with_pairing(heading_band=False))


def closest_per_pair_job(spark: SparkSession, folder: str) -> DataFrame:
    """The closest verified report pair of every vessel pair."""
    return _per_pair(spark, folder)


def closest_encounters_job(spark: SparkSession, folder: str) -> DataFrame:
    """The single closest verified report pair overall."""
    return pairing.closest_encounters(_verified(spark, folder), k=1)


def vessel_encounter_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per vessel: verified encounter rows, partners, least separation, sharp turns."""
    return pairing.vessel_encounter_summary(_verified(spark, folder))


def vessel_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Display labels of both vessels of every encounter."""
    return _per_pair(spark, folder).select(
        "encounter_id", vessel_label("name_a", "mmsi_a").alias("label_a"), vessel_label("name_b", "mmsi_b").alias("label_b")
    )


# ---- reconstruction ------------------------------------------------------------------------------

def encounter_tracks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both vessels' track points within ten minutes of every encounter's match."""
    return _excerpts(spark, folder).select(*reconstruction.EXCERPT_COLUMNS)


def ordered_tracks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encounter track points numbered in time order per side."""
    return reconstruction.ordered_tracks(_excerpts(spark, folder).select(*reconstruction.EXCERPT_COLUMNS))


def speed_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report-to-report speed change inside each encounter side's excerpt."""
    return reconstruction.speed_changes(_excerpts(spark, folder))


def deceleration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Least speed change per encounter side."""
    return reconstruction.deceleration(_excerpts(spark, folder))


def merge_same_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Excerpt reports of one instant merged into one mean position."""
    return reconstruction.merge_same_time(_excerpts(spark, folder)).select(
        "encounter_id", "side", "ts", "lat", "lon", F.col("reports").cast("bigint").alias("reports")
    )


def track_point_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Excerpt sizes per encounter and whether both sides can be interpolated."""
    chosen, merged = _merged(spark, folder)
    return reconstruction.track_point_counts(merged, chosen)


def encounter_time_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 241 grid instants of every encounter."""
    return reconstruction.encounter_time_grid(_per_pair(spark, folder))


def resample_tracks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both vessels interpolated onto every encounter's grid."""
    chosen, merged = _merged(spark, folder)
    return reconstruction.resample_tracks(merged, reconstruction.encounter_time_grid(chosen))


def _profile(spark: SparkSession, folder: str) -> DataFrame:
    chosen, merged = _merged(spark, folder)
    return reconstruction.excerpt_profile(merged, chosen)


def separation_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distance between the two interpolated vessels at every grid instant."""
    return _profile(spark, folder)


def separation_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    """Grid instants within the 60 m safety limit."""
    return reconstruction.separation_flags(_profile(spark, folder), DEFAULT.reconstruction.safety_limit_m)


def time_below_limit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Time each encounter spent within the safety limit on the grid."""
    flags = reconstruction.separation_flags(_profile(spark, folder), DEFAULT.reconstruction.safety_limit_m)
    return reconstruction.time_below_limit(flags, DEFAULT.reconstruction.step_s)


def closest_approach_job(spark: SparkSession, folder: str) -> DataFrame:
    """Grid instant of least interpolated separation per encounter."""
    return reconstruction.closest_approach(_profile(spark, folder))


def track_extent_job(spark: SparkSession, folder: str) -> DataFrame:
    """Padded map frame of each encounter's two excerpts."""
    return reconstruction.track_extent(_excerpts(spark, folder))


def track_endpoints_job(spark: SparkSession, folder: str) -> DataFrame:
    """First and last excerpt point of each encounter side."""
    return reconstruction.track_endpoints(_excerpts(spark, folder))


def reconstruct_encounters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Closest point of approach and deceleration of every encounter."""
    tracks, chosen = _chosen(spark, folder)
    return reconstruction.reconstruct_encounters(tracks, chosen).select(*reconstruction.RECONSTRUCTION_COLUMNS)


def encounter_meetings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every meeting of two vessels, reconstructed: pairs that met again later have several."""
    tracks = stage(_tracks(spark, folder), "tracks")
    meetings = materialize(pairing.encounter_meetings(pairing.verified_encounters(tracks)))
    return reconstruction.reconstruct_encounters(tracks, meetings).select(
        "encounter_id", "mmsi_a", "mmsi_b", "start_ts", "end_ts", "encounter_rows", F.col("ts_a").alias("match_ts"),
        F.col("sep_m").alias("match_sep_m"), "cpa_ts", "cpa_sep_m", "cpa_lat", "cpa_lon", "interpolated",
    )


def collision_warnings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of ships that would pass within the safety limit if both held course and speed."""
    return collision_course.collision_warnings(cleaning.downsample_tracks(_tracks(spark, folder)))


def incident_chart_data_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One record per encounter with all that its map and separation chart show, written to `output` and read back."""
    tracks, chosen = _chosen(spark, folder)
    return write_checked(charts.chart_records(tracks, chosen), output_folder(spark, output, "incident_charts"))


# ---- end to end ----------------------------------------------------------------------------------

def incident_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The closest verified encounter of all, reconstructed: the flagship run."""
    return incident_plans.incident_report(_reports(spark, folder), DEFAULT, k=1)


def incident_report_all_job(spark: SparkSession, folder: str) -> DataFrame:
    """One reconstructed incident per vessel pair with a verified encounter."""
    return incident_plans.incident_report(_reports(spark, folder), DEFAULT, k=None)


def incident_report_radius_job(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per vessel pair with the study area taken as the true circle."""
    return incident_plans.incident_report(_reports(spark, folder), Settings(radius_geofence=True), k=None)


def incident_report_by_area_job(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per vessel pair for every study area, each with its own geofence."""
    return area_plans.incident_report_by_area(_reports(spark, folder), read_table(spark, folder, "sea_areas"))


def area_boxes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Geofence box of every study area."""
    return area_plans.area_boxes(read_table(spark, folder, "sea_areas"))


def area_traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily reports and distinct ships inside every study area."""
    return area_plans.area_traffic(_reports(spark, folder), read_table(spark, folder, "sea_areas"))


def area_traffic_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily traffic per area with a sketch-based distinct ship count."""
    return area_plans.area_traffic(_reports(spark, folder), read_table(spark, folder, "sea_areas"), approximate=True)


# ---- files and persisted tables ------------------------------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return report_files.require_files(read_table(spark, folder, "csv_lines"))


def _file_reports(spark: SparkSession, folder: str) -> DataFrame:
    return report_files.scan_report_files(_lines(spark, folder), read_table(spark, folder, "type_overrides"))


def read_report_folder(
    spark: SparkSession, files: str, overrides: DataFrame | None = None, settings: Settings = DEFAULT
) -> DataFrame:
    """Typed reports straight from report files: `files` is a folder or pattern that Spark can read. No file is an error."""
    lines = report_files.require_files(report_files.read_report_lines(spark, files))
    return report_files.scan_report_files(lines, overrides, settings).drop("file_path")


def scan_report_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed reports from the raw report files, either header variant."""
    return _file_reports(spark, folder)


def file_header_variants_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Header variant, width and short lines of every report file.

    Files whose header lacks a needed column are listed in a table at `output`, with a warning in the log.
    """
    lines = _lines(spark, folder)
    output = output_folder(spark, output, "incomplete_files")
    if incomplete := replace_table(report_files.missing_columns(lines), output).count():
        log.warning("%d report files lack a needed column; they are listed in %s", incomplete, output)
    return report_files.header_variants(lines)


def incident_report_from_files_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The closest encounter found in the raw report files, written as a table."""
    reports = _file_reports(spark, folder).withColumn("report_id", F.struct(*FILE_KEYS))
    result = incident_plans.incident_report(reports, DEFAULT, k=1, order_keys=("report_id",))
    return replace_table(result, output_folder(spark, output, "incident_from_files"))


def ingest_report_files_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Typed reports from the files written once as a table partitioned by UTC day."""
    typed = _file_reports(spark, folder).withColumn("day", utc_day("ts"))
    back = replace_table(typed, output_folder(spark, output, "reports_by_day"), ["day"])
    return back.select(*report_files.FILE_REPORT_COLUMNS)


def write_tracks_by_day_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Track points written partitioned by UTC day; rows and ships per day as read back."""
    tracks = cleaning.public_tracks(_tracks(spark, folder)).withColumn("day", utc_day("ts"))
    back = replace_table(tracks, output_folder(spark, output, "tracks_by_day"), ["day"])
    return back.groupBy("day").agg(F.count(F.lit(1)).alias("tracks"), F.countDistinct("mmsi").alias("vessels"))


def write_incident_tables_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Tracks, verified encounters and incidents written as tables; incidents read back.

    The tracks table is written first and the later steps read it, so the
    cleaning runs once and the lineage is cut at a table.
    """
    output = output_folder(spark, output, "tables")
    tracks = write_checked(cleaning.public_tracks(_tracks(spark, folder)), os.path.join(output, "tracks"))
    verified = write_checked(pairing.verified_encounters(tracks), os.path.join(output, "encounters"))
    chosen = incident_plans.choose_encounters(verified, k=None)
    result = incident_plans.incidents(tracks, chosen)
    return write_checked(result, os.path.join(output, "incidents"))


def encounter_summary_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters, vessel pairs and least separation of every day with traffic."""
    tracks = stage(_tracks(spark, folder), "tracks")
    return pairing.encounter_summary_by_day(tracks, pairing.verified_encounters(tracks))


def encounter_rate_map_job(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic and encounters per map cell, and how often ships met for the traffic there."""
    tracks = stage(_tracks(spark, folder), "tracks")
    return risk.encounter_rate_map(tracks, pairing.verified_encounters(tracks))


def unique_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed with each relayed message once, and the number of its copies."""
    return unique_reports(read_table(spark, folder, "position_reports"))


# ---- single vessels ------------------------------------------------------------------------------

def port_dwell_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds each vessel lay moored in each study area, per UTC day."""
    return vessels.port_dwell(_reports(spark, folder), read_table(spark, folder, "sea_areas"))


def position_jumps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Track points that the vessel can't have reached since its point before."""
    return vessels.position_jumps(cleaning.track_points(_reports(spark, folder)))


def vessel_register_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Name, type and length of every vessel, written as a table for later jobs to join; read back."""
    register = vessels.vessel_register(read_table(spark, folder, "position_reports"), read_table(spark, folder, "type_overrides"))
    return write_checked(register, output_folder(spark, output, "vessel_register"))


def separate_tracks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Track points with ships that share an id told apart."""
    return shared_ids.separate_tracks(cleaning.track_points(_reports(spark, folder)))


def vessel_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip of every ship, with its start, end and distance."""
    return trips.vessel_trips(materialize(separate_tracks_job(spark, folder).select(*trips.TRIP_INPUT, "sog")))


def collision_aftermath_job(spark: SparkSession, folder: str) -> DataFrame:
    """What both ships of every pair's closest encounter did in the hour after it."""
    reports = stage(_reports(spark, folder), "reports")
    tracks = stage(cleaning.clean_tracks(reports), "tracks")
    return aftermath.collision_aftermath(pairing.closest_per_pair(pairing.verified_encounters(tracks)), reports)


def sailing_together_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ships that sail side by side for ten minutes or more, with the encounter rows that this explains."""
    tracks = stage(_tracks(spark, folder), "tracks")
    return convoys.sailing_together(tracks, pairing.verified_encounters(tracks))
