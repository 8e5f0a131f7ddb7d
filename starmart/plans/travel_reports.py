"""Reports on tourists: who is in the country, which climate they travel to, and which state they are bound for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans import travel
from starmart.session import work_path
from starmart.sources.labels import code_label_lookup
from starmart.sources.tables import read_table

#: The dictionary's code for every destination that is no listed state.
OTHER_STATE = "99"


def tourists_present_by_day(clean: DataFrame, year: int = 2025) -> DataFrame:
    """Arrivals, departures and tourists in the country, per citizenship and day of ``year``.

    Only those who arrive in the year count. The day of departure is no day of presence, and a tourist without a
    departure date stays to the end of the year. Entries are reduced to one count per citizenship and day before they are summed up.
    """
    stays = clean.distinct().where((F.year("arrdate") == year) & (F.col("depdate").isNull() | (F.col("depdate") >= F.col("arrdate"))))
    moves = stays.select("i94cit", F.inline(F.array(F.struct(F.col("arrdate").alias("date"), F.lit(1).alias("arrived"), F.lit(0).alias("departed")),
                                                    F.struct(F.col("depdate").alias("date"), F.lit(0).alias("arrived"), F.lit(1).alias("departed")))))
    counted = moves.where(F.year("date") == year).groupBy("i94cit", "date").agg(F.sum("arrived").alias("arrivals"), F.sum("departed").alias("departures"))
    # Every citizenship has an arrival, so its days can be laid out from these counts.
    first, last = F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date")
    days = counted.select("i94cit").distinct().select("i94cit", F.explode(F.sequence(first, last)).alias("date"))
    filled = days.join(counted, ["i94cit", "date"], "left").fillna(0, ["arrivals", "departures"])
    so_far = Window.partitionBy("i94cit").orderBy("date")
    return filled.select("date", "i94cit", "arrivals", "departures", F.sum(F.col("arrivals") - F.col("departures")).over(so_far).alias("present"))


def tourist_climate_by_country(entries: DataFrame, travellers: DataFrame, port_temp: DataFrame, labels: DataFrame) -> DataFrame:
    """Entries, and the mean temperature of the port cities they lead to, per citizenship and month of arrival.

    Entries are counted per admission number first, so a number that very many of them share, or lack, is one row a month and city in the join.
    """
    counted = entries.groupBy("admission_id", F.month("arrival_date").alias("month"), "city_temp_id").agg(F.count(F.lit(1)).alias("n"))
    citizens = travellers.select("admission_id", "citizen_of").distinct()
    by_country = (counted.join(citizens, "admission_id", "left").groupBy("citizen_of", "month", "city_temp_id").agg(F.sum("n").alias("n"))
                  .join(port_temp.select("city_temp_id", "avg_temperature"), "city_temp_id", "left"))
    warm = F.when(F.col("avg_temperature").isNotNull(), F.col("n"))
    result = by_country.groupBy("citizen_of", "month").agg(
        F.sum("n").alias("entries"), F.coalesce(F.sum(F.when(F.col("city_temp_id").isNotNull(), F.col("n"))), F.lit(0)).alias("with_temperature"),
        (F.sum(warm * F.col("avg_temperature")) / F.sum(warm)).alias("mean_temperature"))
    countries = labels.where("format = 'i94cntyl'").groupBy("code").agg(F.min("label").alias("country"))
    named = result.join(F.broadcast(countries), F.col("citizen_of").cast("string") == F.col("code"), "left")
    return named.select("citizen_of", "month", "country", "entries", "with_temperature", "mean_temperature")


def tourist_destination_states(aligned: DataFrame, labels: DataFrame) -> DataFrame:
    """Trips per citizenship and state of destination, and how many of them land in that state.

    Addresses that are no listed state count as other. Both code lists are fixed and small, so every task holds them.
    """
    trips = aligned.where(F.col("i94cit").isin(travel.KEPT_CITIZENSHIPS) & (F.col("i94visa") == travel.PLEASURE_VISA)).distinct()
    states = labels.where("format = 'i94addrl'").groupBy(F.col("code").alias("state_code")).agg(F.min("label").alias("state"))
    ports = (labels.where("format = 'i94prtl' and contains(label, ',')").groupBy(F.col("code").alias("i94port"))
             .agg(F.collect_set(F.trim(F.substring_index("label", ",", -1))).alias("port_states")))
    known = trips.join(F.broadcast(states.select("state_code")), F.col("i94addr") == F.col("state_code"), "left").join(F.broadcast(ports), "i94port", "left")
    code = F.coalesce("state_code", F.lit(OTHER_STATE))
    through = (code != OTHER_STATE) & F.array_contains("port_states", code)
    counted = (known.groupBy(F.col("i94cit").cast("int").alias("i94cit"), code.alias("state_code"))
               .agg(F.count(F.lit(1)).alias("trips"), F.count_if(through).alias("trips_through_state")))
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("i94cit"))
    return (counted.join(F.broadcast(states), "state_code", "left")
            .select("i94cit", "state_code", "state", "trips", "trips_through_state", share.alias("share")))


# --------------------------------------------------------------------------- job entry points

def run_tourists_present_by_day(spark: SparkSession, root: str) -> DataFrame:
    return tourists_present_by_day(travel.run_clean_arrivals(spark, root))


def run_tourist_climate_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Build the travel tables, then report from them as stored."""
    tables = travel.write_travel_model(spark, [read_table(spark, root, "arrivals")], read_table(spark, root, "city_temperatures"),
                                       read_table(spark, root, "port_codes"), work_path(spark, "travel_model"))
    return tourist_climate_by_country(tables["tourist_entries"], tables["travelers"], tables["port_temperature"],
                                      code_label_lookup(read_table(spark, root, "label_lines")))


def run_tourist_destination_states(spark: SparkSession, root: str) -> DataFrame:
    return tourist_destination_states(travel.arrivals_aligned([read_table(spark, root, "arrivals")]), code_label_lookup(read_table(spark, root, "label_lines")))
