"""Association jobs: frequencies, entropy, chi-square, Cramér's V, mutual information, regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtoll.functions import codebooks as cb
from roadtoll.functions import columns as C
from roadtoll.operators import aggregates, imputation, sampling, stats
from roadtoll.plans import crash
from roadtoll.plans.features import LABEL, LETHALITY_FEATURES, accident_ratios_frame, lethality_table
from roadtoll.plans.io import output_dir, read
from roadtoll.plans.preprocess import cleaned_accidents, cleaned_persons, cleaned_vehicles
from roadtoll.sources import sinks
from roadtoll.sources.tables import ROW_ID

ACCIDENT_CODES = ["severity", "speed_zone", "light_condition", "road_geometry", "accident_type", "day_of_week"]
ENTROPY_CODES = ["severity", "speed_zone", "light_condition", "road_geometry", "accident_type", "no_of_vehicles"]
FACTORS = ["accident_type", "road_geometry", "light_condition", "speed_zone", "no_of_vehicles"]
ACCIDENT_MI_FEATURES = ["at_intersection", "no_of_vehicles", "accident_type", "unprotected_ratio", "road_geometry"]
ACCIDENT_MI_TARGETS = ["severity", "is_lethal", "fatal_ratio"]
PERSON_MI_FEATURES = ["sex", "age_group", "in_metal_box", "road_user_type", "unprotected"]
PERSON_MI_TARGETS = ["dead", "inj_level"]
VEHICLE_TRAITS = ["vehicle_year_manuf", "vehicle_weight", "tare_weight", "carry_capacity", "cubic_capacity", "seating_capacity"]
TREND_XS = ["no_of_vehicles", "unprotected_ratio"]
PROFILE_MEASURES = ["speed_zone", "no_of_vehicles", "no_persons", "no_persons_killed", "no_persons_inj_2",
                    "no_persons_inj_3"]
DISTRIBUTION_COLUMNS = ["speed_zone", "light_condition", "road_geometry_desc", "accident_type_desc", "day_week_desc"]


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of each non-null value of the main accident codes."""
    acc = read(spark, data_dir, "accident")
    return aggregates.value_counts(acc, ACCIDENT_CODES).select(
        "column_name", "value", F.col("rows").cast("long"), "share")


def contingency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed (factor value, severity) counts for the main accident factors."""
    acc = read(spark, data_dir, "accident")
    return aggregates.contingency(acc, FACTORS, "severity").select(
        "feature", F.col("x").cast("int"), F.col("y").cast("int"), F.col("rows").cast("long"))


def column_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shannon entropy in bits of each main accident code."""
    acc = read(spark, data_dir, "accident")
    return stats.entropy(acc, ENTROPY_CODES, base=2.0).select(
        "column_name", F.col("entropy").alias("entropy_bits"), F.col("values").cast("long"),
        F.col("rows").cast("long"))


def _lethal_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "accident").withColumn(LABEL, C.flag(F.col("no_persons_killed") > 0))


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square of each accident factor against the lethal flag (Yates for 2 x 2)."""
    chi = stats.chi_square(_lethal_accidents(spark, data_dir), FACTORS, LABEL, yates=True)
    return chi.select("feature", "chi2", "dof", "n")


def cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-corrected Cramér's V of each accident factor against the lethal flag."""
    return stats.cramers_v(stats.chi_square(_lethal_accidents(spark, data_dir), FACTORS, LABEL, yates=True))


def accident_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact MI and normalised MI of accident factors against severity outcomes."""
    ratios = accident_ratios_frame(spark, data_dir)
    return stats.mutual_information(ratios, ACCIDENT_MI_FEATURES, ACCIDENT_MI_TARGETS).select(
        "feature", "target", "mi", "nmi", "rows")


def person_mi_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised persons with known (not imputed) enclosure and protection and ``dead``."""
    classified = crash.classify_persons(read(spark, data_dir, "person"), cleaned_vehicles(spark, data_dir))
    return classified.withColumn("dead", C.flag(F.col("inj_level") == 1))


def person_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact MI of person traits against death and injury level, known flags only."""
    return stats.mutual_information(person_mi_input(spark, data_dir), PERSON_MI_FEATURES, PERSON_MI_TARGETS,
                                    drop_nulls_in=[*PERSON_MI_FEATURES, "inj_level"]).select(
        "feature", "target", "mi", "nmi", "rows")


def fatal_ratio_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares lines of fatal ratio on vehicle count and on unprotected share."""
    return stats.trend_lines(accident_ratios_frame(spark, data_dir), TREND_XS, "fatal_ratio")


def lethality_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each crash factor raises the odds of a death with the others held equal, over all accidents.

    Accidents without a known speed limit or another factor are left out.  All
    but n are null where the factors do not determine the odds.
    """
    accidents = read(spark, data_dir, "accident").where("speed_zone < 120").join(
        crash.person_shares(read(spark, data_dir, "person")).select("accident_no", "unprotected_ratio"), "accident_no")
    factors = accidents.select(
        C.flag(F.col("no_persons_killed") > 0).alias(LABEL), "speed_zone", "no_of_vehicles", "no_persons", "unprotected_ratio",
        C.flag_in("road_geometry", cb.INTERSECTION_GEOMETRIES).alias("at_intersection"), C.flag_in("light_condition", [1, 2]).alias("day"))
    names = factors.columns[1:]
    n, terms = stats.logistic(factors, LABEL, names)
    rows = []
    for name, (coef, error) in zip(["intercept", *names], terms or [(None, None)] * (1 + len(names))):
        ratios = [None] * 3 if coef is None else [float(np.exp(coef + z * error)) for z in (0, -1.959964, 1.959964)]
        rows.append((name, coef, error, *ratios, n))
    return spark.createDataFrame(rows, "term string, coef double, std_err double, odds_ratio double, ci_low double, ci_high double, n bigint")


def ols_table(spark: SparkSession, df: DataFrame, y: str, xs: list[str]) -> DataFrame:
    """OLS results as one row per term, repeating the model-level statistics."""
    terms, model = stats.ols(df, y, xs)
    rows = [(name, coef, se, t, p, model["n"], model["r2"], model["adj_r2"], model["f_stat"], model["log_likelihood"])
            for name, coef, se, t, p in terms]
    return spark.createDataFrame(rows, "term string, coef double, std_err double, t double, p_value double, "
                                       "n bigint, r2 double, adj_r2 double, f_stat double, log_likelihood double")


def fatal_ratio_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatal ratio on vehicle count and unprotected share: coefficients and inference statistics."""
    return ols_table(spark, accident_ratios_frame(spark, data_dir), "fatal_ratio", TREND_XS)


def fatal_ratio_ols_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information criteria of the fatal-ratio model, and whether its residuals look normal.

    All but n are null where the model is not determined or leaves no residual.
    """
    _, m = stats.ols(accident_ratios_frame(spark, data_dir), "fatal_ratio", TREND_XS)
    names = ["aic", "bic", "residual_skew", "residual_kurtosis", "jarque_bera", "jarque_bera_p"]
    values = [m.get(name) if m["independent"] and m["log_likelihood"] is not None else None for name in names]
    return spark.createDataFrame([(m["n"], *values)], "n bigint, aic double, bic double, skew double, kurtosis double, "
                                                      "jarque_bera double, jb_p_value double")


def vehicle_trait_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which measured traits of a vehicle, such as its age or weight, tell whether someone in it dies."""
    vehicle = ["accident_no", "vehicle_id"]
    killed = read(spark, data_dir, "person").where("inj_level = 1").select(*vehicle).distinct().withColumn("killed", F.lit(1))
    rows = read(spark, data_dir, "vehicle").join(killed, vehicle, "left").withColumn("killed", F.coalesce("killed", F.lit(0)))
    return stats.nearest_neighbour_information(rows, VEHICLE_TRAITS, "killed").withColumnsRenamed({"feature": "trait", "positives": "killed"})


def fatal_ratio_durbin_watson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Are the errors of the fatal-ratio model related from one accident to the next, by accident number?  About 2: no."""
    n, value = stats.durbin_watson(accident_ratios_frame(spark, data_dir), "fatal_ratio", TREND_XS, "accident_no")
    return spark.createDataFrame([(n, value)], "n bigint, durbin_watson double")


def fatal_ratio_trend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of fatal ratio on vehicle count and on unprotected share with their 95% confidence bands, ready to plot."""
    return stats.trend_bands(accident_ratios_frame(spark, data_dir), TREND_XS, "fatal_ratio")


def unprotected_share_by_injury(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of people without belt or helmet per injury level, with an interval that covers how many values were imputed."""
    persons = crash.classify_persons(read(spark, data_dir, "person"), cleaned_vehicles(spark, data_dir))
    return imputation.share_by_level(persons, "inj_level", "in_metal_box", "unprotected")


def mi_ranking(table: DataFrame, features: list[str], label: str = LABEL) -> DataFrame:
    """Features ranked by exact MI with the label (ties by name)."""
    mi = stats.mutual_information(table, features, [label], drop_nulls_in=[])
    rank = F.row_number().over(Window.orderBy(F.desc("mi"), F.asc("feature")))
    return mi.select("feature", "mi").withColumn("rank", rank.cast("int"))


def mi_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 48 lethality features ranked by mutual information with the lethal label."""
    return mi_ranking(lethality_table(spark, data_dir), LETHALITY_FEATURES)


def _accident_study_input(spark: SparkSession, data_dir: str, seed: int = crash.DEFAULT_SEED) -> DataFrame:
    accidents = cleaned_accidents(spark, data_dir)
    persons = cleaned_persons(spark, data_dir, seed)
    shares = crash.person_shares(persons, unprotected=F.col("unprotected"))
    ratios = crash.accident_ratios(accidents, shares)
    return sampling.downsample_negatives(ratios, LABEL, ["accident_no"], seed, tag="balance")


def accident_associations(spark: SparkSession, data_dir: str, seed: int = crash.DEFAULT_SEED) -> DataFrame:
    """Association study on a lethal/non-lethal balanced sample of the cleaned tables.

    Writes the trend lines and the least-squares model of fatal ratio on the
    sample; returns MI and normalised MI of each factor x outcome pair.
    """
    sample = _accident_study_input(spark, data_dir, seed)
    root = output_dir(spark, data_dir, "accident_associations")
    sinks.publish_table(stats.trend_lines(sample, TREND_XS, "fatal_ratio"), f"{root}/trend_lines")
    sinks.publish_table(ols_table(spark, sample, "fatal_ratio", TREND_XS), f"{root}/ols")
    return stats.mutual_information(sample, ACCIDENT_MI_FEATURES, ACCIDENT_MI_TARGETS).select(
        "feature", "target", "mi", "nmi")


def person_associations(spark: SparkSession, data_dir: str, seed: int = crash.DEFAULT_SEED) -> DataFrame:
    """MI of person traits against death and injury level on a sample balanced by death.

    Uses the cleaned (imputed) persons; all killed persons plus as many
    others, drawn reproducibly.  Returns feature, target, mi, nmi, rows.
    """
    persons = cleaned_persons(spark, data_dir, seed).withColumn("dead", C.flag(F.col("inj_level") == 1))
    sample = sampling.downsample_negatives(persons, "dead", [ROW_ID], seed, tag="person_balance")
    return stats.mutual_information(sample, PERSON_MI_FEATURES, PERSON_MI_TARGETS).select(
        "feature", "target", "mi", "nmi", "rows")


def fatal_vs_all_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of each factor value among all and among fatal accidents."""
    acc = read(spark, data_dir, "accident")
    return aggregates.compare_distributions(acc, DISTRIBUTION_COLUMNS, F.col("severity") == 1).select(
        "column_name", "value", F.col("all_rows").cast("long"), "all_pct", F.col("fatal_rows").cast("long"),
        "fatal_pct")


def severity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, sample std, min, max and count per severity level and measure."""
    acc = read(spark, data_dir, "accident").where(F.col("severity").isNotNull()).withColumn(
        "speed_zone", F.when(~F.col("speed_zone").isin(cb.SPEED_SENTINELS), F.col("speed_zone")))
    prof = aggregates.cluster_profile(acc, "severity", PROFILE_MEASURES)
    return prof.select("severity", F.col("column_name").alias("measure"), "mean", "median", "std_dev", "min", "max",
                       F.col("count").cast("long"))


WILSON_Z = 1.959963984540054  # two-sided 95% normal quantile


def wilson_bounds(successes: str, trials: str, z: float = WILSON_Z):
    """Wilson score interval (lower, upper) for a binomial share, as Column expressions."""
    n = F.col(trials).cast("double")
    p = F.col(successes).cast("double") / n
    z2 = z * z
    centre = (p + F.lit(z2) / (2 * n)) / (1 + F.lit(z2) / n)
    half = F.lit(z) * F.sqrt(p * (1 - p) / n + F.lit(z2) / (4 * n * n)) / (1 + F.lit(z2) / n)
    # Clamp rounding residue so a share of 0 or 1 has a bound of exactly 0 or 1.
    return F.greatest(F.lit(0.0), centre - half), F.least(F.lit(1.0), centre + half)


def speed_zone_lethality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lethal share of accidents per known speed zone, with a 95% Wilson interval.

    Accidents with a known speed zone (not null, 777 or 999); lethal means at
    least one person killed.  Shows how the risk of a death rises with the
    speed limit, with the uncertainty of each zone's share.
    """
    acc = read(spark, data_dir, "accident").where(
        F.col("speed_zone").isNotNull() & ~F.col("speed_zone").isin(cb.SPEED_SENTINELS))
    counts = acc.groupBy("speed_zone").agg(
        F.count(F.lit(1)).alias("accidents"), F.count_if(F.col("no_persons_killed") > 0).alias("lethal_accidents"))
    lower, upper = wilson_bounds("lethal_accidents", "accidents")
    return counts.select("speed_zone", "accidents", "lethal_accidents",
                         (F.col("lethal_accidents") / F.col("accidents")).alias("lethal_share"),
                         lower.alias("share_lower"), upper.alias("share_upper"))


def protection_injury_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death and serious-injury shares per known enclosure x protection class.

    Persons whose enclosure and protection are both known (no imputation) and
    whose injury level is known; ``killed_share`` is inj_level 1 and
    ``serious_share`` inj_level 1 or 2, each over the group's persons.
    """
    persons = person_mi_input(spark, data_dir).where(
        F.col("in_metal_box").isNotNull() & F.col("unprotected").isNotNull() & F.col("inj_level").isNotNull())
    counts = persons.groupBy("in_metal_box", "unprotected").agg(
        F.count(F.lit(1)).alias("persons"), F.count_if(F.col("inj_level") == 1).alias("killed"),
        F.count_if(F.col("inj_level") <= 2).alias("killed_or_serious"))
    return counts.select("in_metal_box", "unprotected", "persons", "killed", "killed_or_serious",
                         (F.col("killed") / F.col("persons")).alias("killed_share"),
                         (F.col("killed_or_serious") / F.col("persons")).alias("serious_share"))


def injury_severity_by_seat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death and serious-injury shares per seating position and known protection class.

    Persons normalised as in the cleaning step (a blank seat is the driver's,
    missing-value tokens are null); persons without a seat (``NA``, pedestrians)
    are left out, and protection and injury level must be known.  Compares front and rear seats, belted or not.
    """
    persons = crash.normalize_persons(read(spark, data_dir, "person")).withColumn(
        "unprotected", crash.protection("helmet_belt_worn"))
    known = persons.where((F.col("seating_position") != "NA") & F.col("unprotected").isNotNull()
                          & F.col("inj_level").isNotNull())
    counts = known.groupBy("seating_position", "unprotected").agg(
        F.count(F.lit(1)).alias("persons"), F.count_if(F.col("inj_level") == 1).alias("killed"),
        F.count_if(F.col("inj_level") <= 2).alias("killed_or_serious"))
    return counts.select("seating_position", "unprotected", "persons", "killed", "killed_or_serious",
                         (F.col("killed") / F.col("persons")).alias("killed_share"),
                         (F.col("killed_or_serious") / F.col("persons")).alias("serious_share"))


VEHICLE_AGE_BAND_YEARS = 5


def vehicle_age_severity(spark: SparkSession, data_dir: str, band_years: int = VEHICLE_AGE_BAND_YEARS) -> DataFrame:
    """Fatal-crash share of vehicles per age band at the time of the crash.

    Age = crash year - year of manufacture (vehicles with both known and an
    age of 0 or more), grouped in bands of ``band_years``; a vehicle counts
    as in a fatal crash when its accident has severity 1.  Vehicle rows are
    joined to their accident's year and severity, one row per accident.
    """
    acc = read(spark, data_dir, "accident").select(
        "accident_no", F.year(C.parse_date("accident_date", "yyyy-MM-dd")).alias("crash_year"), "severity")
    veh = read(spark, data_dir, "vehicle").select("accident_no", "vehicle_year_manuf").where(
        F.col("vehicle_year_manuf").isNotNull())
    joined = veh.join(acc, "accident_no", "inner").withColumn(
        "age", F.col("crash_year") - F.col("vehicle_year_manuf").cast("int")).where(F.col("age") >= 0)
    banded = joined.withColumn("age_band_start", (F.floor(F.col("age") / band_years) * band_years).cast("int"))
    counts = banded.groupBy("age_band_start").agg(
        F.count(F.lit(1)).alias("vehicles"), F.count_if(F.col("severity") == 1).alias("fatal_vehicles"))
    return counts.select("age_band_start", (F.col("age_band_start") + band_years - 1).alias("age_band_end"),
                         "vehicles", "fatal_vehicles", (F.col("fatal_vehicles") / F.col("vehicles")).alias("fatal_share"))


def ejection_fatality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons, deaths and death share per repaired vehicle type and ejection code.

    Persons matched to a vehicle (repaired type known) with a known ejection
    code (9 means not known) and injury level; compares how often occupants die by whether and
    how they left the vehicle, per vehicle type.
    """
    persons = crash.attach_vehicle_type(read(spark, data_dir, "person"), cleaned_vehicles(spark, data_dir))
    known = persons.where(F.col("vehicle_type").isNotNull() & (F.col("ejected_code") != 9)
                          & F.col("inj_level").isNotNull())
    counts = known.groupBy("vehicle_type", "ejected_code").agg(
        F.count(F.lit(1)).alias("persons"), F.count_if(F.col("inj_level") == 1).alias("killed"))
    return counts.select("vehicle_type", "ejected_code", "persons", "killed",
                         (F.col("killed") / F.col("persons")).alias("killed_share"))
