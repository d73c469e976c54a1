"""Derive cohort membership, hospital problem counts and comorbidities from encounter diagnoses.

Codes are classified in the terminology table, never in the event table. Each diagnosis's comorbidity groups
are encoded as a bitmask, so an encounter's events pre-aggregate to one narrow row before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.clinical.warehouse import Warehouse
from bounceback.columns import ALL_COMORBIDITIES, ENCOUNTER
from bounceback.functions.text import normalize_text, is_any
from bounceback.operators.frames import text_array
from bounceback.operators.rules import join_matching_rules

# Matches a range rule with dots removed, such as "g830 - g834": a common prefix and a range of final digits.
_CODE_RANGE = r"\A(\w+)([0-9]) - \1([0-9])\z"


def icd_codes(warehouse: Warehouse) -> DataFrame:
    """Return the normalized ICD-10-CM codes for each diagnosis. The result may contain duplicates."""
    terms = warehouse.table("diagnosis_terms").where(
        is_any("code_system", ["ICD-10-CM"])
    )
    return terms.where("code_value IS NOT NULL").select(
        "diagnosis_key", normalize_text("code_value").alias("icd_code")
    )


def first_match_comorbidity_groups(warehouse: Warehouse) -> DataFrame:
    """Map diagnoses to comorbidity groups, using only the first matching rule for each code."""
    groups = warehouse.rules.first_match(
        icd_codes(warehouse), "icd_code", "comorbidity", "comorbidity_group"
    )
    return groups.where("comorbidity_group IS NOT NULL").select(
        "diagnosis_key", "comorbidity_group"
    )


def all_comorbidity_groups(warehouse: Warehouse) -> DataFrame:
    """Map diagnoses to comorbidity groups using all matching rules, with prefix matching to include subcodes.

    Dots are ignored, so ``I10.`` matches ``I10`` and ``E11.2`` matches ``E11.22``.
    """
    match_text = F.translate("match_text", ".", "")
    stem, start_digit, end_digit = (
        F.regexp_extract(match_text, _CODE_RANGE, group) for group in (1, 2, 3)
    )
    digits = F.sequence(start_digit.try_cast("int"), end_digit.try_cast("int"))
    expanded_codes = F.transform(
        digits, lambda digit: F.concat(stem, digit.cast("string"))
    )
    prefixes = warehouse.rules.rule_set("comorbidity").select(
        "rule_rank",
        "outcome",
        F.lit("prefix").alias("match_kind"),
        F.explode(F.coalesce(expanded_codes, F.array(match_text))).alias("match_text"),
    )
    codes = icd_codes(warehouse).withColumn(
        "icd_code", F.translate("icd_code", ".", "")
    )
    return join_matching_rules(codes, "icd_code", prefixes).selectExpr(
        "diagnosis_key", "outcome AS comorbidity_group"
    )


def _group_bitmasks(groups: DataFrame) -> DataFrame:
    """Return one bitmask per diagnosis, with a bit set for each of its groups in ``ALL_COMORBIDITIES``."""
    indexed = groups.withColumn(
        "place",
        F.array_position(text_array(ALL_COMORBIDITIES), F.col("comorbidity_group")),
    )
    bitmask = F.expr("bit_or(IF(place > 0, shiftleft(1L, int(place) - 1), 0L))")
    return indexed.groupBy("diagnosis_key").agg(bitmask.alias("group_bits"))


def with_flags(stays: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Replace the ``group_bits`` bitmask with one 0/1 column per group in ``flags``."""
    flag_exprs = (
        f"int(getbit(coalesce(group_bits, 0L), {ALL_COMORBIDITIES.index(name)})) AS {name}"
        for name in flags
    )
    return stays.selectExpr("*", *flag_exprs).drop("group_bits")


def comorbidity_flags(
    warehouse: Warehouse, stays: DataFrame, groups: DataFrame, flags: Sequence[str]
) -> DataFrame:
    """Return one row per stay, with comorbidity flags derived from that stay's diagnoses.

    ``groups`` is the output of ``first_match_comorbidity_groups`` or ``all_comorbidity_groups``.
    """
    events = warehouse.join_by_diagnosis(
        warehouse.table("diagnosis_events"), _group_bitmasks(groups)
    )
    encounter_bitmasks = events.groupBy(ENCOUNTER).agg(
        F.bit_or("group_bits").alias("group_bits")
    )
    return with_flags(
        stays.select(ENCOUNTER).join(encounter_bitmasks, ENCOUNTER, "left"), flags
    )


def _cohort_diagnoses(warehouse: Warehouse) -> DataFrame:
    classified = warehouse.rules.first_match(
        icd_codes(warehouse), "icd_code", "cohort", "cohort"
    )
    return classified.where("cohort IS NOT NULL").selectExpr(
        "diagnosis_key", "true AS cohort_code"
    )


def _is_final_billing_diagnosis() -> Column:
    return is_any("diagnosis_type", ["Billing Diagnosis"]) & normalize_text(
        "id_type"
    ).endswith("finaldiagnosis")


def cohort_encounters(warehouse: Warehouse) -> DataFrame:
    """Return the distinct encounters with a final billing diagnosis on the cohort code list."""
    billing_events = warehouse.table("diagnosis_events").where(
        _is_final_billing_diagnosis()
    )
    qualifying_events = warehouse.join_by_diagnosis(
        billing_events, _cohort_diagnoses(warehouse), "left_semi"
    )
    return qualifying_events.select(ENCOUNTER).distinct()


def _hospital_problem_count() -> Column:
    return F.when(
        is_any("diagnosis_type", ["Hospital Problem"]),
        F.coalesce("event_count", F.lit(0)),
    )


def hospital_problem_counts(warehouse: Warehouse, stays: DataFrame) -> DataFrame:
    """Count hospital problems for each stay that has at least one hospital problem record."""
    problems = warehouse.table("diagnosis_events").select(
        ENCOUNTER, _hospital_problem_count().alias("problems")
    )
    counts = (
        problems.where("problems IS NOT NULL")
        .groupBy(ENCOUNTER)
        .agg(F.sum("problems").alias("hosp_problem_cnt"))
    )
    return counts.join(stays, ENCOUNTER, "left_semi")


def cohort_encounter_features(warehouse: Warehouse, groups: DataFrame) -> DataFrame:
    """Return ``cohort_encounters`` with problem counts and comorbidity bitmasks, scanning the events once."""
    diagnosis_lookup = _group_bitmasks(groups).join(
        _cohort_diagnoses(warehouse).distinct(), "diagnosis_key", "full"
    )
    events = warehouse.join_by_diagnosis(
        warehouse.table("diagnosis_events"), diagnosis_lookup, "left"
    ).select(
        ENCOUNTER,
        "group_bits",
        _hospital_problem_count().alias("problems"),
        F.when(F.col("cohort_code"), _is_final_billing_diagnosis()).alias("qualifies"),
    )
    encounters = events.groupBy(ENCOUNTER).agg(
        F.bool_or("qualifies").alias("qualifies"),
        F.sum("problems").alias("hosp_problem_cnt"),
        F.bit_or("group_bits").alias("group_bits"),
    )
    return encounters.where("qualifies").drop("qualifies")


def code_usage(warehouse: Warehouse) -> DataFrame:
    """Return event and encounter counts for each ICD code in use, with its first matching comorbidity group."""
    events = warehouse.join_by_diagnosis(
        warehouse.table("diagnosis_events"), icd_codes(warehouse).distinct()
    )
    usage = events.groupBy("icd_code").agg(
        F.count("*").alias("event_rows"),
        F.count_distinct(ENCOUNTER).alias("encounter_count"),
    )
    classified = warehouse.rules.first_match(
        usage, "icd_code", "comorbidity", "comorbidity_group"
    )
    return classified.select(
        "icd_code", "comorbidity_group", "event_rows", "encounter_count"
    )
