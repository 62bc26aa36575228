"""Guaranteed roster: which enrolled students keep a place next year, at
which school and level.

From last year's enrolment records, keep active students in regular
education who are old enough, find their current level, promote them one
level, move students of merged schools to the successor school (one hop),
keep places whose (school, next level) is offered, and choose one place per
student: the latest enrolment, then the highest target school, then the
record stored first.

Data movement: the enrolment table is filtered and joined against broadcast
lookups inside the scan stage, and shuffled once, on the student id, for the
survivor step. A partial group limit before that shuffle cuts every student
(including the NULL-id group) to one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plazas.functions import age_at, latest_birth_for_age, parse_date, strict_long
from plazas.operators import checked_lookup, first_per_key, null_safe_join, require_unique_output
from plazas.operators.checks import lookup_sizes
from plazas.operators.joins import semi_join, sized_broadcast
from plazas.rules import RULES, Rules
from plazas.sources.tables import ORDINAL, TableFolder, require_ordinal

ENROLMENT_DATES = ("fecha_incorporacion", "fecha_retiro", "sal_fec_nac")


def with_parsed_dates(mat: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Replace the three text dates by parsed dates (NULL when no date)."""
    return mat.withColumns({c: parse_date(c, rules.first_year, rules.last_year)
                            for c in ENROLMENT_DATES if c in mat.columns})


def is_active_regular(rules: Rules = RULES) -> Column:
    """No parsable withdrawal date, and a regular education type. Over
    *text* dates this parses the withdrawal date itself."""
    regular = F.col("cod_ens").isin(list(rules.regular_education))
    return regular & F.col("fecha_retiro").isNull()


def active_regular(mat: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Records of active students in regular education, dates parsed."""
    return with_parsed_dates(mat, rules).where(is_active_regular(rules))


def with_age(mat: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Add the completed age at the cutoff from the parsed birth date."""
    return mat.withColumn(rules.age_column, age_at("sal_fec_nac", rules.cutoff))


def old_enough(mat: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Records whose student reaches the minimum age at the cutoff, with
    the age added; no birth date drops the record. The filter compares the
    birth date with one constant, so the date is parsed once per row."""
    latest = latest_birth_for_age(rules.cutoff, rules.min_age)
    return with_age(mat.where(F.col("sal_fec_nac") <= F.lit(latest)), rules)


def level_lookup(codigos: DataFrame) -> DataFrame:
    return codigos.select("cod_ens", "cod_gra", "cod_nivel")


def require_level_lookup(codigos: DataFrame) -> int:
    """Fail if the grade-to-level table repeats a grade; return its rows."""
    from plazas.operators import require_unique

    return require_unique(level_lookup(codigos), ["cod_ens", "cod_gra"], "codigos_nivel")


def with_level(mat: DataFrame, codigos: DataFrame, rules: Rules = RULES,
               rows: int | None = None) -> DataFrame:
    """Join the grade-to-level table (fails if it repeats a grade), keep
    levels from the minimum up, and add next year's level."""
    joined = checked_lookup(mat, level_lookup(codigos), ["cod_ens", "cod_gra"],
                            "codigos_nivel", rows=rows, max_bytes=rules.broadcast_max_bytes)
    return (joined.where(F.col("cod_nivel") >= rules.min_level)
            .withColumn(rules.level_column, F.col("cod_nivel") + rules.promotion))


def eligible(mat: DataFrame, codigos: DataFrame, rules: Rules = RULES,
             rows: int | None = None) -> DataFrame:
    """Active regular records of students old enough, with current and next
    level."""
    return with_level(old_enough(active_regular(mat, rules), rules), codigos, rules, rows)


def merger_lookup(fusiones: DataFrame) -> DataFrame:
    return fusiones.select("rbd", F.col("rbd_principal").alias("_successor"))


def with_target_school(mat: DataFrame, fusiones: DataFrame, rules: Rules = RULES,
                       rows: int | None = None) -> DataFrame:
    """Add the target school: each merger row of the record's school yields
    one row with its successor (the own school when the successor is NULL);
    no merger row keeps the school. One hop only; repeated merger rows repeat
    the record. A record without any school raises."""
    mergers = merger_lookup(fusiones)
    if rows is not None:
        mergers = sized_broadcast(mergers, rows, rules.broadcast_max_bytes)
    joined = null_safe_join(mat, mergers, ["rbd"], "left")
    return joined.withColumn(
        rules.school_column,
        strict_long(F.coalesce(F.col("_successor"), F.col("rbd")),
                    "enrolment record without school reached the merger step"),
    ).drop("_successor")


def offer_pairs_of(offer: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Distinct (school, level) pairs of an offer, named as roster targets."""
    return offer.select(F.col("rbd").alias(rules.school_column),
                        F.col("cod_nivel").alias(rules.level_column)).distinct()


def offered(cands: DataFrame, offer: DataFrame, rules: Rules = RULES,
            pair_rows: int | None = None) -> DataFrame:
    """Candidates whose (target school, next level) is offered, each once
    however many courses offer the pair. With ``pair_rows`` (a count of the
    offer's distinct pairs) the pairs are broadcast when within bound;
    otherwise Catalyst's size statistics decide."""
    keys = [rules.school_column, rules.level_column]
    pairs = offer_pairs_of(offer, rules)
    if pair_rows is not None:
        return cands.join(sized_broadcast(pairs, pair_rows, rules.broadcast_max_bytes), keys,
                          "left_semi")
    return semi_join(cands, pairs, keys)


def roster_lookup_sizes(codigos: DataFrame, fusiones: DataFrame, offer: DataFrame,
                        rules: Rules = RULES) -> dict[str, int]:
    """One job before the roster runs: fail if the grade-to-level table
    repeats a grade, and count it, the merger rows and the offer's distinct
    (school, level) pairs, so each can be broadcast behind its count."""
    return lookup_sizes({"codigos_nivel": (level_lookup(codigos), ["cod_ens", "cod_gra"])},
                        {"fusiones": merger_lookup(fusiones),
                         "offer_pairs": offer_pairs_of(offer, rules)})


def candidate_places(mat: DataFrame, codigos: DataFrame, fusiones: DataFrame,
                     offer: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Eligible, merger-mapped records whose target school offers the next
    level: one row per record and merger row."""
    return places_of_active(active_regular(mat, rules), codigos, fusiones, offer, rules)


def places_of_active(active: DataFrame, codigos: DataFrame, fusiones: DataFrame,
                     offer: DataFrame, rules: Rules = RULES) -> DataFrame:
    """``candidate_places`` for records that are known to be active and
    regular, dates parsed."""
    sizes = roster_lookup_sizes(codigos, fusiones, offer, rules)
    levels = with_level(old_enough(active, rules), codigos, rules, sizes["codigos_nivel"])
    return offered(with_target_school(levels, fusiones, rules, sizes["fusiones"]), offer, rules,
                   sizes["offer_pairs"])


def roster_order(rules: Rules = RULES) -> list[Column]:
    """Latest enrolment first (no date last), then the highest target
    school, then the record stored first."""
    return [F.col("fecha_incorporacion").desc_nulls_last(),
            F.col(rules.school_column).desc_nulls_last(),
            F.col(ORDINAL).asc()]


def best_places(cands: DataFrame, rules: Rules = RULES) -> DataFrame:
    """One candidate per student id; all NULL ids form one group."""
    return first_per_key(cands, ["sal_run"], roster_order(rules))


def roster_columns(rules: Rules = RULES) -> list[str]:
    return ["sal_run", rules.school_column, rules.level_column]


def build_roster(mat: DataFrame, codigos: DataFrame, fusiones: DataFrame, offer: DataFrame,
                 rules: Rules = RULES, extra: tuple[str, ...] = ()) -> DataFrame:
    """The guaranteed roster: one row per student with target school and
    next level, plus any ``extra`` columns of the winning record. ``mat``
    must carry the stored ordinal ``_ord``."""
    require_ordinal(mat, "enrolment records (matricula)")
    best = best_places(candidate_places(mat, codigos, fusiones, offer, rules), rules)
    return best.select(*roster_columns(rules), *extra)


ROSTER_INPUT_COLUMNS = ("sal_run", "rbd", "fecha_incorporacion", "fecha_retiro",
                        "cod_ens", "cod_gra", "sal_fec_nac")


def roster_inputs(tables: TableFolder, offer: DataFrame | None = None,
                  extra: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    mat = tables.table("matricula", ordered=True).select(
        *ROSTER_INPUT_COLUMNS, *extra, ORDINAL)
    return {
        "mat": mat,
        "codigos": tables.table("codigos_nivel"),
        "fusiones": tables.table("fusiones"),
        "offer": offer if offer is not None else tables.table("oferta_test"),
    }


# ---------------------------------------------------------------------------
# Queries over a folder of input tables.


def guaranteed_roster(spark: SparkSession, folder: str) -> DataFrame:
    """The guaranteed roster against the supplied offer file."""
    return build_roster(**roster_inputs(TableFolder(spark, folder)))


def materialised_offer(tables: TableFolder) -> DataFrame:
    """The offer the job builds, written once to the checkpoint folder. The
    offer is small next to the enrolment table (bounded by schools times
    courses); reading it back, the roster counts its pairs cheaply and
    broadcasts them into its scan stage instead of rebuilding the offer.
    Fails when the offer repeats a key."""
    from plazas.plans.offer import OFFER_KEY, build_offer, offer_inputs
    from plazas.session import materialise

    offer = materialise(build_offer(**offer_inputs(tables)))
    require_unique_output(offer, OFFER_KEY, "offer")
    return offer


def chained_roster(spark: SparkSession, folder: str) -> DataFrame:
    """The guaranteed roster against the offer the job builds itself."""
    tables = TableFolder(spark, folder)
    return build_roster(**roster_inputs(tables, offer=materialised_offer(tables)))


def roster_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """The guaranteed roster by student id, the NULL id last."""
    return guaranteed_roster(spark, folder).orderBy(F.col("sal_run").asc_nulls_last())


def roster_with_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """The roster with region and administration type of the winning record."""
    return build_roster(**roster_inputs(TableFolder(spark, folder),
                                        extra=("cod_region", "tipo_dependencia")),
                        extra=("cod_region", "tipo_dependencia"))


def enrolment_dates_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolment records with their three text dates parsed."""
    mat = TableFolder(spark, folder).table("matricula")
    return with_parsed_dates(mat.select("sal_run", "rbd", *ENROLMENT_DATES))


def active_regular_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    """Records of active students in regular education."""
    mat = TableFolder(spark, folder).table("matricula")
    return active_regular(mat.select("sal_run", "rbd", "cod_ens", "cod_gra",
                                     "fecha_incorporacion", "fecha_retiro")).select(
        "sal_run", "rbd", "cod_ens", "cod_gra", "fecha_incorporacion")


def enrolment_age_at_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Completed age of every enrolled student at the cutoff."""
    mat = TableFolder(spark, folder).table("matricula")
    parsed = mat.select("sal_run", "rbd", parse_date("sal_fec_nac").alias("sal_fec_nac"))
    return with_age(parsed).select("sal_run", "rbd", "sal_fec_nac", RULES.age_column)


def eligible_enrolments_next_level(spark: SparkSession, folder: str) -> DataFrame:
    """Active regular records of students old enough, with levels."""
    t = TableFolder(spark, folder)
    e = eligible(t.table("matricula"), t.table("codigos_nivel"))
    return e.select("sal_run", "rbd", RULES.age_column, "cod_nivel", RULES.level_column)


def enrolment_target_school(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible records moved to the successor of a merged school."""
    t = TableFolder(spark, folder)
    e = with_target_school(eligible(t.table("matricula"), t.table("codigos_nivel")),
                           t.table("fusiones"))
    return e.select("sal_run", "rbd", RULES.school_column, RULES.level_column)


def candidate_places_query(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate places against the supplied offer file."""
    i = roster_inputs(TableFolder(spark, folder))
    c = candidate_places(i["mat"], i["codigos"], i["fusiones"], i["offer"])
    return c.select("sal_run", "rbd", RULES.school_column, RULES.level_column,
                    "fecha_incorporacion")


def offer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (school, level) pairs of the supplied offer file."""
    return offer_pairs_of(TableFolder(spark, folder).table("oferta_test"))


def records_without_withdrawal(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolment records whose withdrawal text is no date (the student is
    still active), with the raw text."""
    mat = TableFolder(spark, folder).table("matricula")
    return mat.where(parse_date("fecha_retiro").isNull()).select("sal_run", "rbd", "fecha_retiro")


def regular_education_records(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolment records of the regular education types."""
    mat = TableFolder(spark, folder).table("matricula")
    return mat.where(F.col("cod_ens").isin(list(RULES.regular_education))).select(
        "sal_run", "rbd", "cod_ens", "cod_gra")
