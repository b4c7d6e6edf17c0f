"""Command-line runner: ``python -m roadtoll <job> <data_dir> [--show N] [--out DIR]``.

Runs one job on the extracts in ``data_dir`` and prints its first rows, or
writes the whole result as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadtoll.plans import (associations, classification, clustering, extracts, features, preprocess, quality, revisions,
                            safety, samples, trends, validation)
from roadtoll.session import build_session
from roadtoll.streaming import daily
from roadtoll.streaming import revisions as stream_revisions

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "load_csv_extracts": extracts.load_csv_extracts,
    "preprocess_crash_tables": preprocess.preprocess_crash_tables,
    "clean_vehicles": preprocess.clean_vehicles,
    "clean_persons": preprocess.clean_persons,
    "clean_accidents": preprocess.clean_accidents,
    "holiday_dates": preprocess.holiday_dates,
    "flag_public_holidays": preprocess.flag_public_holidays,
    "repair_weekday": preprocess.repair_weekday,
    "repair_vehicle_types": preprocess.repair_vehicle_types,
    "normalize_person_fields": preprocess.normalize_person_fields,
    "attach_vehicle_type": preprocess.attach_vehicle_type,
    "enclosure_class": preprocess.enclosure_class,
    "impute_enclosure": preprocess.impute_enclosure,
    "protection_class": preprocess.protection_class,
    "impute_protection": preprocess.impute_protection,
    "validate_crash_extracts": quality.validate_crash_extracts,
    "quarantine_accident_rows": quality.quarantine_accident_rows,
    "vehicle_key_conflicts": quality.vehicle_key_conflicts,
    "duplicate_person_rows": quality.duplicate_person_rows,
    "orphan_references": quality.orphan_references,
    "reconcile_person_counts": quality.reconcile_person_counts,
    "complete_case_counts": quality.complete_case_counts,
    "accident_person_shares": features.accident_person_shares,
    "accident_ratios": features.accident_ratios,
    "accident_time_features": features.accident_time_features,
    "age_band_upper": features.age_band_upper,
    "severity_index": features.severity_index,
    "one_hot_accident_categories": features.one_hot_accident_categories,
    "category_codes": features.category_codes,
    "weekday_hour_weights": features.weekday_hour_weights,
    "fatal_time_grid_raw": features.fatal_time_grid_raw,
    "fatal_time_grid_weighted": features.fatal_time_grid_weighted,
    "fatal_casualties": features.fatal_casualties,
    "lethality_features": features.lethality_features,
    "balanced_accident_sample": samples.balanced_accident_sample,
    "balanced_person_sample": samples.balanced_person_sample,
    "balanced_protection_sample": samples.balanced_protection_sample,
    "stratified_split": samples.stratified_split,
    "stratified_folds": samples.stratified_folds,
    "value_frequencies": associations.value_frequencies,
    "contingency_counts": associations.contingency_counts,
    "column_entropy": associations.column_entropy,
    "chi_square_tests": associations.chi_square_tests,
    "cramers_v": associations.cramers_v,
    "accident_mutual_information": associations.accident_mutual_information,
    "person_mutual_information": associations.person_mutual_information,
    "fatal_ratio_trends": associations.fatal_ratio_trends,
    "fatal_ratio_ols": associations.fatal_ratio_ols,
    "fatal_ratio_ols_diagnostics": associations.fatal_ratio_ols_diagnostics,
    "vehicle_trait_information": associations.vehicle_trait_information,
    "fatal_ratio_durbin_watson": associations.fatal_ratio_durbin_watson,
    "fatal_ratio_trend_bands": associations.fatal_ratio_trend_bands,
    "unprotected_share_by_injury": associations.unprotected_share_by_injury,
    "lethality_odds_ratios": associations.lethality_odds_ratios,
    "mi_feature_ranking": associations.mi_feature_ranking,
    "accident_associations": associations.accident_associations,
    "person_associations": associations.person_associations,
    "fatal_vs_all_distribution": associations.fatal_vs_all_distribution,
    "severity_profiles": associations.severity_profiles,
    "speed_zone_lethality": associations.speed_zone_lethality,
    "protection_injury_rates": associations.protection_injury_rates,
    "injury_severity_by_seat": associations.injury_severity_by_seat,
    "protection_effect_within_vehicles": safety.protection_effect_within_vehicles,
    "vehicle_make_safety_ratings": safety.vehicle_make_safety_ratings,
    "death_count_completeness": safety.death_count_completeness,
    "vehicle_age_severity": associations.vehicle_age_severity,
    "ejection_fatality_rates": associations.ejection_fatality_rates,
    "tune_tree_depth": classification.tune_tree_depth,
    "tree_study": classification.tree_study,
    "tune_forest_grid": classification.tune_forest_grid,
    "forest_study": classification.forest_study,
    "score_all_accidents": classification.score_all_accidents,
    "forest_backtest_by_year": validation.forest_backtest_by_year,
    "calibrated_death_risk": validation.calibrated_death_risk,
    "kmeans_elbow_hazard": clustering.kmeans_elbow_hazard,
    "hazard_clusters": clustering.hazard_clusters,
    "kmeans_elbow_time": clustering.kmeans_elbow_time,
    "kmeans_elbow_time_raw": clustering.kmeans_elbow_time_raw,
    "time_cluster_counts": clustering.time_cluster_counts,
    "time_clusters_weighted": clustering.time_clusters_weighted,
    "time_clusters_raw": clustering.time_clusters_raw,
    "time_clusters_merged": clustering.time_clusters_merged,
    "revision_latest_state": revisions.revision_latest_state,
    "apply_revisions_to_accidents": revisions.apply_revisions_to_accidents,
    "late_revisions": revisions.late_revisions,
    "accident_state_history": revisions.accident_state_history,
    "stream_revision_upsert": stream_revisions.stream_revision_upsert,
    "daily_fatality_stream": daily.daily_fatality_stream,
    "monthly_fatality_trend": trends.monthly_fatality_trend,
    "crash_black_spots": trends.crash_black_spots,
    "approx_distinct_nodes": trends.approx_distinct_nodes,
    "approx_speed_quantiles": trends.approx_speed_quantiles,
    "approx_top_vehicle_makes": trends.approx_top_vehicle_makes,
    "holiday_fatality_rates": trends.holiday_fatality_rates,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadtoll", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the extracts as <name>.parquet; for load_csv_extracts as <name>.csv")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the whole result as Parquet here instead of printing")
    parser.add_argument("--master", help="Spark master, such as local[8]; default from the environment")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
