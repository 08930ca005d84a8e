"""Command line: run one job over a folder of tables and show or save its result.

    python -m roadlens incident_report /data/tables
    python -m roadlens link_lookup /data/tables --param link=72816 --out /data/out/link
    spark-submit --py-files roadlens.zip -m roadlens ...   (on a cluster)

Parameters are passed as ``name=value`` and converted to int, float or a list of
ints (``counties=3,11``) when they look like one.
"""

from __future__ import annotations

import argparse
import sys

from roadlens.plans import (
    along_links, enrichment, incident_export, incident_files, link_reports, map_clusters, network, page_reports, past_reports, sql_access,
    table_reports,
)
from roadlens.session import build_session
from roadlens.sources import link_tables

JOBS = {
    "incident_report": link_reports.incident_report,
    "incident_counts": link_reports.incident_counts,
    "incident_density": link_reports.incident_density,
    "incident_report_rollup": link_reports.incident_report_rollup,
    "category_year_trend": link_reports.category_year_trend,
    "link_join": link_reports.link_join,
    "county_year_counts": link_reports.county_year_counts,
    "municipality_incident_counts": link_reports.municipality_incident_counts,
    "speed_limit_incident_counts": link_reports.speed_limit_incident_counts,
    "maintenance_share": link_reports.maintenance_share,
    "top_links_by_incidents": link_reports.top_links_by_incidents,
    "rank_links_within_county": link_reports.rank_links_within_county,
    "unmatched_incidents": link_reports.unmatched_incidents,
    "objects_without_incidents": link_reports.objects_without_incidents,
    "link_fanout": link_reports.link_fanout,
    "decode_categories": table_reports.decode_categories,
    "speed_limit_distribution": table_reports.speed_limit_distribution,
    "road_length_by_speed_limit": table_reports.road_length_by_speed_limit,
    "county_coverage": table_reports.county_coverage,
    "snapshot_key_violations": table_reports.snapshot_key_violations,
    "table_check": table_reports.table_check,
    "table_row_counts": table_reports.table_row_counts,
    "duplicate_incident_loads": table_reports.duplicate_incident_loads,
    "dedupe_incidents": table_reports.dedupe_incidents,
    "late_incidents": table_reports.late_incidents,
    "load_volume_by_month": table_reports.load_volume_by_month,
    "position_histogram": table_reports.position_histogram,
    "approx_distinct_links": table_reports.approx_distinct_links,
    "approx_position_quantiles": table_reports.approx_position_quantiles,
    "approx_top_links": table_reports.approx_top_links,
    "sample_incidents_by_year": table_reports.sample_incidents_by_year,
    "explode_pages": page_reports.explode_pages,
    "flatten_road_objects": page_reports.flatten_road_objects,
    "page_chain_check": page_reports.page_chain_check,
    "quarantine_bad_pages": page_reports.quarantine_bad_pages,
    "run_summary": page_reports.run_summary,
    "parse_quality_report": page_reports.parse_quality_report,
    "latest_object_versions": page_reports.latest_object_versions,
    "objects_changed_since": page_reports.objects_changed_since,
    "objects_in_counties": page_reports.objects_in_counties,
    "object_property_values": page_reports.object_property_values,
    "object_property_catalog": page_reports.object_property_catalog,
    "snapshot_diff": page_reports.snapshot_diff,
    "object_version_history": page_reports.object_version_history,
    "speed_limit_changes": page_reports.speed_limit_changes,
    "positional_link_join": page_reports.positional_link_join,
    "incident_map_clusters": map_clusters.incident_map_clusters,
    "enriched_incidents": enrichment.enriched_incidents,
    "incident_report_as_of": past_reports.incident_report_as_of,
    "export_incident_files": incident_export.export_incident_files,
    "link_corridors": network.link_corridors,
    "maintenance_flag_model": network.maintenance_flag_model,
    "parse_incident_csv": incident_files.parse_incident_csv,
    "validate_incident_files": incident_files.validate_incident_files,
    "incident_row_violations": incident_files.incident_row_violations,
    "link_lookup": link_tables.link_lookup,
    "incident_black_spots": along_links.incident_black_spots,
    "incident_points": along_links.incident_points,
    "limit_change_effect": along_links.limit_change_effect,
    "ad_hoc_sql": sql_access.ad_hoc_sql,
}


def _value(text: str):
    for convert in (int, float):
        try:
            return convert(text)
        except ValueError:
            pass
    if "," in text and all(p.strip().lstrip("-").isdigit() for p in text.split(",")):
        return tuple(int(p) for p in text.split(","))
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadlens", description="Run a road-incident job over a folder of tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet for every input table")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(master=args.master)  # without one, that of spark-submit stays
    result = JOBS[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
