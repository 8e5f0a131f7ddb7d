"""Travel model: tourist arrivals joined to seasonal city temperatures.

Inputs: monthly arrival records (SAS numerics as doubles), monthly city temperature
readings (all text), the port code list and the code-label dictionary. The port list
and the dictionary are fixed code lists, so they are broadcast; every other input
grows with the data and is joined with the plan adaptive execution picks at run time.
"""

from __future__ import annotations

import logging
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import sas_days_to_date, to_date_or_null, two_digit_month
from starmart.operators.keys import dense_sequence, sort_key
from starmart.operators.quality import key_checks
from starmart.sources.labels import code_label_lookup
from starmart.session import work_path
from starmart.sources.files import replace_parquet
from starmart.sources.tables import align_columns, read_table

logger = logging.getLogger(__name__)

# The 28 columns every monthly arrival file carries, in file order.
ARRIVAL_COLUMNS = [
    "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr", "depdate",
    "i94bir", "i94visa", "count", "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag",
    "biryear", "dtaddto", "gender", "insnum", "airline", "admnum", "fltno", "visatype",
]
# Columns that only one month's file carries.
JUNE_ONLY_COLUMNS = ["validres", "delete_days", "delete_mexl", "delete_dup", "delete_visa", "delete_recdup"]

# Citizenship codes kept by the model, and the pleasure visa class.
KEPT_CITIZENSHIPS = [582, 528, 576, 577]
PLEASURE_VISA = 2

US_COUNTRY = "United States"
TEMPERATURE_FROM = "2008-09-01"
MAX_UNCERTAINTY = 5


# --------------------------------------------------------------------------- arrivals

def arrivals_aligned(frames: Sequence[DataFrame]) -> DataFrame:
    """Union monthly arrival frames on the 28 common columns (raises if one lacks any)."""
    union, _ = align_columns(frames, ARRIVAL_COLUMNS)
    return union


def arrival_schema_drift(arrivals: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Per file: rows, and which columns beyond the common ones carry values (comma-joined,
    in column order; empty when none), i.e. the drift a union has to absorb."""
    optional = [c for c in arrivals.columns if c not in ARRIVAL_COLUMNS and c != file_column]
    per_file = arrivals.groupBy(file_column).agg(F.count(F.lit(1)).alias("rows"),
                                                 *[F.count(c).alias(c) for c in optional])
    present = F.concat_ws(",", *[F.when(F.col(c) > 0, F.lit(c)) for c in optional])
    return per_file.select(file_column, "rows", present.alias("extra_columns"))


def _whole(c: str, type_name: str):
    col = F.col(c)
    return F.when(~F.isnan(col), col).try_cast(type_name)


def clean_arrivals(aligned: DataFrame) -> DataFrame:
    """Pleasure-visa arrivals of the kept citizenships, codes cast, dates converted."""
    kept = aligned.where(F.col("i94cit").isin(KEPT_CITIZENSHIPS) & (F.col("i94visa") == PLEASURE_VISA))
    return kept.select(
        _whole("cicid", "bigint").alias("cicid"),
        _whole("i94cit", "int").alias("i94cit"),
        _whole("i94res", "int").alias("i94res"),
        "i94port",
        sas_days_to_date("arrdate").alias("arrdate"),
        _whole("i94mode", "int").alias("i94mode"),
        sas_days_to_date("depdate").alias("depdate"),
        _whole("biryear", "int").alias("biryear"),
        to_date_or_null("dtaddto", "MMddyyyy").alias("dtaddto"),
        "gender", "airline",
        _whole("admnum", "bigint").alias("admnum"),
        "fltno", "visatype",
    )


# --------------------------------------------------------------------------- temperatures

def temperature_readings(temps: DataFrame) -> DataFrame:
    """US readings from the cut-off date with a temperature: typed, Country dropped, deduplicated."""
    dt = to_date_or_null("dt", "yyyy-MM-dd")
    kept = temps.where((F.col("Country") == US_COUNTRY) & (dt >= F.lit(TEMPERATURE_FROM).cast("date"))
                       & F.col("AverageTemperature").try_cast("double").isNotNull())
    typed = kept.select(dt.alias("dt"),
                        F.col("AverageTemperature").try_cast("decimal(9,3)").alias("temperature"),
                        F.col("AverageTemperatureUncertainty").try_cast("decimal(9,3)").alias("uncertainty"),
                        F.col("City").alias("city"), F.col("Latitude").alias("latitude"),
                        F.col("Longitude").alias("longitude"))
    return typed.distinct()


def clean_temperatures(temps: DataFrame, drop_uncertain: bool = True) -> DataFrame:
    """One row per (dt, city): mean measures, smallest coordinate pair; very uncertain rows dropped."""
    readings = temperature_readings(temps)
    per_key = readings.groupBy("dt", "city").agg(
        F.avg("temperature").cast("double").alias("avg_temperature"),
        F.avg("uncertainty").cast("double").alias("avg_temperature_uncertainty"),
        F.min(F.struct("latitude", "longitude")).alias("pos"))
    out = per_key.select("dt", "city", "avg_temperature", "avg_temperature_uncertainty",
                         "pos.latitude", "pos.longitude")
    if drop_uncertain:
        out = out.where(~(F.col("avg_temperature_uncertainty") > MAX_UNCERTAINTY)
                        | F.col("avg_temperature_uncertainty").isNull())
    return out


def temperature_key_conflicts(temps: DataFrame) -> DataFrame:
    """(dt, city) pairs that keep several different readings after exact duplicates go."""
    readings = temperature_readings(temps)
    return readings.groupBy("dt", "city").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def temperature_range_check(temps: DataFrame) -> DataFrame:
    """Extremes of the typed temperature and readings with uncertainty above the limit."""
    readings = temperature_readings(temps)
    return readings.agg(F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"),
                        F.count_if(F.col("uncertainty") > MAX_UNCERTAINTY).alias("over_5"),
                        F.count(F.lit(1)).alias("rows"))


def port_temperature(clean: DataFrame) -> DataFrame:
    """Unweighted mean of daily means per (calendar month, city), numbered 0..N-1."""
    monthly = clean.groupBy(two_digit_month("dt").alias("month_of_year"), "city").agg(
        F.avg("avg_temperature").alias("avg_temperature"),
        F.avg("avg_temperature_uncertainty").alias("avg_temperature_uncertainty"),
        F.min(F.struct("latitude", "longitude")).alias("pos"))
    rows = monthly.select("month_of_year", "city", "avg_temperature", "avg_temperature_uncertainty",
                          "pos.latitude", "pos.longitude")
    numbered = dense_sequence(rows, sort_key(["month_of_year", "city"]), "city_temp_id", 0)
    return numbered.select("city_temp_id", "month_of_year", "city", "avg_temperature",
                           "avg_temperature_uncertainty", "latitude", "longitude")


# --------------------------------------------------------------------------- model tables

def port_names(ports: DataFrame) -> DataFrame:
    """Port code to trimmed, upper-cased name; a fixed code list, safe to broadcast."""
    return F.broadcast(ports.select("port_code", F.upper(F.trim("port_name")).alias("port_name")))


def tourist_entries(clean: DataFrame, ports: DataFrame, port_temp: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per kept arrival with port name and the temperature id of its city and month."""
    named = clean.join(port_names(ports), clean.i94port == F.col("port_code"), "left").drop("port_code")
    ids = port_temp.groupBy(F.upper(F.trim("city")).alias("t_name"), F.col("month_of_year").alias("t_month")) \
        .agg(F.min("city_temp_id").alias("city_temp_id"))
    # At most twelve rows for each name of the port list remain, so every task can hold them.
    cities = ports.select(F.upper(F.trim("port_name")).alias("t_name"))
    ids = F.broadcast(ids.join(F.broadcast(cities), "t_name", "left_semi"))
    month = two_digit_month("arrdate")
    joined = named.join(ids, (F.col("port_name") == F.col("t_name")) & (month == F.col("t_month")), "left")
    out = joined.select("cicid", F.col("arrdate").alias("arrival_date"), F.col("depdate").alias("departure_date"),
                        F.col("i94port").alias("port_code"), "port_name", "city_temp_id",
                        F.col("i94mode").alias("entry_mode"), F.col("dtaddto").alias("date_added"), "airline",
                        F.col("fltno").alias("flight_number"), F.col("admnum").alias("admission_id"))
    return out.distinct() if distinct else out


def travelers(clean: DataFrame) -> DataFrame:
    """Distinct traveller attributes with their admission number."""
    return clean.select(F.col("admnum").alias("admission_id"), F.col("i94cit").alias("citizen_of"),
                        F.col("i94res").alias("resident_of"), F.col("biryear").alias("year_of_birth"),
                        "gender", F.col("visatype").alias("visa_type")).distinct()


def travel_quality_checks(port_temp: DataFrame, entries: DataFrame, travellers: DataFrame) -> DataFrame:
    """Null-key, unique-key and non-empty checks on the three model tables, all reported."""
    return (key_checks(port_temp, "port_temperature", ["city_temp_id"])
            .unionByName(key_checks(entries, "tourist_entries", ["cicid"]))
            .unionByName(key_checks(travellers, "travelers", ["admission_id"])))


# --------------------------------------------------------------------------- reports

def arrival_date_range(clean: DataFrame) -> DataFrame:
    return clean.agg(F.min("arrdate").alias("first_arrival"), F.max("arrdate").alias("last_arrival"),
                     F.min("depdate").alias("first_departure"), F.max("depdate").alias("last_departure"))


def arrivals_by_port_month(entries: DataFrame) -> DataFrame:
    """Arrivals and distinct travellers per (port, month), with the port's name."""
    rows = entries.where(F.col("arrival_date").isNotNull())
    return rows.groupBy("port_code", F.month("arrival_date").alias("month")).agg(
        F.max("port_name").alias("port_name"),
        F.count(F.lit(1)).alias("arrivals"), F.count_distinct("admission_id").alias("travellers")) \
        .select("port_code", "month", "port_name", "arrivals", "travellers")


def arrivals_by_country_month(aligned: DataFrame, labels: DataFrame) -> DataFrame:
    """Arrivals per citizenship and month, labelled from the dictionary's country list."""
    code = _whole("i94cit", "int")
    counts = aligned.where(code.isNotNull()).groupBy(code.alias("country_code"),
                                                     _whole("i94mon", "int").alias("month")) \
        .agg(F.count(F.lit(1)).alias("arrivals"))
    countries = labels.where(F.col("format") == "i94cntyl").groupBy("code").agg(F.min("label").alias("country"))
    joined = counts.join(F.broadcast(countries), counts.country_code.cast("string") == countries.code, "left")
    return joined.select("country_code", "month", "country", "arrivals")


def stay_length_by_citizenship(clean: DataFrame) -> DataFrame:
    """Trips, mean and longest stay in days per citizenship."""
    stays = clean.where(F.col("arrdate").isNotNull() & F.col("depdate").isNotNull()
                        & (F.col("depdate") >= F.col("arrdate")))
    stay = F.datediff("depdate", "arrdate")
    return stays.groupBy("i94cit").agg(F.count(F.lit(1)).alias("trips"), F.avg(stay).alias("avg_stay"),
                                       F.max(stay).alias("max_stay"))


def arrival_temperature_by_port_month(entries: DataFrame, port_temp: DataFrame) -> DataFrame:
    """Arrivals per (port, month of year) beside the city's seasonal mean temperature."""
    rows = entries.where(F.col("city_temp_id").isNotNull()).groupBy("port_code", "city_temp_id") \
        .agg(F.count(F.lit(1)).alias("n"))
    temps = port_temp.select("city_temp_id", "month_of_year", "avg_temperature")
    joined = rows.join(temps, "city_temp_id")
    return joined.groupBy("port_code", "month_of_year").agg(F.sum("n").alias("arrivals"),
                                                            F.max("avg_temperature").alias("avg_temperature"))


def repeat_travelers(clean: DataFrame) -> DataFrame:
    """Admission numbers seen with two or more distinct records, with first and last arrival."""
    rows = clean.where(F.col("admnum").isNotNull() & F.col("cicid").isNotNull())
    per = rows.groupBy("admnum").agg(F.count_distinct("cicid").alias("arrivals"),
                                     F.min("arrdate").alias("first_arrival"), F.max("arrdate").alias("last_arrival"))
    return per.where(F.col("arrivals") >= 2)


def temperature_match_rate(entries: DataFrame) -> DataFrame:
    """Per port: tourist entries, those that found a seasonal temperature, and the share."""
    per = entries.groupBy("port_code").agg(F.count(F.lit(1)).alias("entries"),
                                           F.count("city_temp_id").alias("matched"))
    return per.withColumn("match_rate", F.col("matched") / F.col("entries"))


def port_name_collisions(ports: DataFrame) -> DataFrame:
    """Trimmed, upper-cased port names held by several codes."""
    named = ports.select(F.upper(F.trim("port_name")).alias("name"), "port_code")
    return named.groupBy("name").agg(F.count_distinct("port_code").alias("codes"),
                                     F.min("port_code").alias("first_code")).where(F.col("codes") > 1)


def distinct_travelers_per_port_approx(arrivals: DataFrame, lg_k: int = 14) -> DataFrame:
    """Arrivals and an HLL estimate of distinct admission numbers per port."""
    rows = arrivals.where(F.col("i94port").isNotNull() & F.col("admnum").isNotNull())
    per = rows.groupBy("i94port").agg(F.count(F.lit(1)).alias("arrivals"),
                                      F.hll_sketch_agg(F.col("admnum").cast("string"), lg_k).alias("sketch"))
    return per.select("i94port", "arrivals", F.hll_sketch_estimate("sketch").cast("double").alias("travellers_estimate"))


# --------------------------------------------------------------------------- job entry points

def _aligned(spark: SparkSession, root: str) -> DataFrame:
    arrivals = read_table(spark, root, "arrivals")
    return arrivals_aligned([arrivals])


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_arrivals(_aligned(spark, root))


def _port_temp(spark: SparkSession, root: str) -> DataFrame:
    return port_temperature(clean_temperatures(read_table(spark, root, "city_temperatures")))


def run_arrival_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return arrival_schema_drift(read_table(spark, root, "arrivals"))


def run_arrivals_aligned(spark: SparkSession, root: str) -> DataFrame:
    """All arrivals on the common columns; the columns in which files differ are written to a report and logged."""
    drift = arrival_schema_drift(read_table(spark, root, "arrivals"))
    for row in replace_parquet(drift, work_path(spark, "arrival_columns")).collect():  # one row per monthly file
        logger.info("%s: %d rows, dropped columns: %s", row["source_file"], row["rows"], row["extra_columns"] or "none")
    return _aligned(spark, root)


def run_clean_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root)


def run_clean_temperatures(spark: SparkSession, root: str) -> DataFrame:
    return clean_temperatures(read_table(spark, root, "city_temperatures"))


def run_port_temperature(spark: SparkSession, root: str) -> DataFrame:
    return _port_temp(spark, root)


def run_tourist_entries(spark: SparkSession, root: str) -> DataFrame:
    return tourist_entries(_clean(spark, root), read_table(spark, root, "port_codes"), _port_temp(spark, root))


def run_travelers(spark: SparkSession, root: str) -> DataFrame:
    return travelers(_clean(spark, root))


def run_temperature_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return temperature_key_conflicts(read_table(spark, root, "city_temperatures"))


def run_temperature_range_check(spark: SparkSession, root: str) -> DataFrame:
    return temperature_range_check(read_table(spark, root, "city_temperatures"))


def run_arrival_null_profile(spark: SparkSession, root: str) -> DataFrame:
    from starmart.operators.quality import profile_nulls
    return profile_nulls(read_table(spark, root, "arrivals"))


def run_arrival_nan_profile(spark: SparkSession, root: str) -> DataFrame:
    from starmart.operators.quality import profile_nans
    return profile_nans(read_table(spark, root, "arrivals"))


def run_arrival_count_constant(spark: SparkSession, root: str) -> DataFrame:
    from starmart.operators.quality import constant_column
    return constant_column(read_table(spark, root, "arrivals"), "count", 1.0)


def run_arrival_date_range(spark: SparkSession, root: str) -> DataFrame:
    return arrival_date_range(_clean(spark, root))


def run_arrivals_by_port_month(spark: SparkSession, root: str) -> DataFrame:
    return arrivals_by_port_month(run_tourist_entries(spark, root))


def run_arrivals_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    labels = code_label_lookup(read_table(spark, root, "label_lines"))
    return arrivals_by_country_month(_aligned(spark, root), labels)


def run_stay_length_by_citizenship(spark: SparkSession, root: str) -> DataFrame:
    return stay_length_by_citizenship(_clean(spark, root))


def run_arrival_temperature_by_port_month(spark: SparkSession, root: str) -> DataFrame:
    clean = _clean(spark, root)
    port_temp = _port_temp(spark, root)
    entries = tourist_entries(clean, read_table(spark, root, "port_codes"), port_temp)
    return arrival_temperature_by_port_month(entries, port_temp)


def run_temperature_match_rate(spark: SparkSession, root: str) -> DataFrame:
    return temperature_match_rate(run_tourist_entries(spark, root))


def run_repeat_travelers(spark: SparkSession, root: str) -> DataFrame:
    return repeat_travelers(_clean(spark, root))


def run_port_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    return port_name_collisions(read_table(spark, root, "port_codes"))


def run_distinct_travelers_per_port_approx(spark: SparkSession, root: str) -> DataFrame:
    return distinct_travelers_per_port_approx(read_table(spark, root, "arrivals"))


def run_code_label_lookup(spark: SparkSession, root: str) -> DataFrame:
    return code_label_lookup(read_table(spark, root, "label_lines"))


def run_travel_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Write the travel tables, then report the nine checks on the tables as written, with a warning if any fails."""
    return travel_model_build(spark, _monthly_frames(spark, root), read_table(spark, root, "city_temperatures"),
                              read_table(spark, root, "port_codes"), work_path(spark, "travel_model"))[1]


def write_travel_model(spark: SparkSession, arrivals: Sequence[DataFrame], temps: DataFrame, ports: DataFrame,
                       out: str) -> dict[str, DataFrame]:
    """Write port_temperature (by month), tourist_entries and travelers (by birth year), overwriting.

    ``arrivals`` are the monthly frames; one lacking a required column fails the build
    before anything is written. Returns the three tables read back.
    """
    from starmart.sources.files import write_parquet
    clean = clean_arrivals(arrivals_aligned(arrivals))
    write_parquet(port_temperature(clean_temperatures(temps)), f"{out}/port_temperature", ["month_of_year"])
    port_temp = spark.read.schema(PORT_TEMPERATURE_DDL).parquet(f"{out}/port_temperature")
    write_parquet(tourist_entries(clean, ports, port_temp), f"{out}/tourist_entries")
    write_parquet(travelers(clean), f"{out}/travelers", ["year_of_birth"])
    return {
        "port_temperature": port_temp,
        "tourist_entries": spark.read.parquet(f"{out}/tourist_entries"),
        "travelers": spark.read.schema(TRAVELERS_DDL).parquet(f"{out}/travelers"),
    }


PORT_TEMPERATURE_DDL = ("city_temp_id bigint, city string, avg_temperature double, avg_temperature_uncertainty double, "
                        "latitude string, longitude string, month_of_year string")
TRAVELERS_DDL = ("admission_id bigint, citizen_of int, resident_of int, gender string, visa_type string, "
                 "year_of_birth int")


def travel_model_build(spark: SparkSession, arrivals: Sequence[DataFrame], temps: DataFrame, ports: DataFrame,
                       out: str, fail_on_check: bool = False) -> tuple[DataFrame, DataFrame]:
    """Write the three travel tables, then run the nine key checks on them as written.

    The check report is written next to the tables before any failure is raised (only
    with ``fail_on_check``; otherwise failures are left in the report as warnings).
    Returns the written tourist entries and the report.
    """
    from starmart.operators.quality import raise_on_failed_checks
    tables = write_travel_model(spark, arrivals, temps, ports, out)
    report = travel_quality_checks(tables["port_temperature"], tables["tourist_entries"], tables["travelers"])
    report.write.mode("overwrite").parquet(f"{out}/quality_report")
    report = spark.read.parquet(f"{out}/quality_report")
    if fail_on_check:
        raise_on_failed_checks(report, "travel model checks")
    else:
        failed = [f"{r.table_name}.{r.check} = {r.value}" for r in report.where(~F.col("passed")).collect()]
        if failed:
            warnings.warn("travel model checks failed: " + ", ".join(failed), stacklevel=2)
    return tables["tourist_entries"], report


def _monthly_frames(spark: SparkSession, root: str) -> list[DataFrame]:
    """The arrival records as one table; the union step takes any number of monthly frames."""
    return [read_table(spark, root, "arrivals")]


def run_travel_model_build(spark: SparkSession, root: str) -> DataFrame:
    entries, _ = travel_model_build(spark, _monthly_frames(spark, root), read_table(spark, root, "city_temperatures"),
                                    read_table(spark, root, "port_codes"), work_path(spark, "travel_model"))
    return entries
