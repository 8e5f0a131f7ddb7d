"""Tourist reports on small invented rows."""

import datetime as dt

from starmart.plans import travel_reports
from starmart.plans.travel import ARRIVAL_COLUMNS

LABELS = [("i94addrl", "CA", "CALIFORNIA"), ("i94addrl", "99", "All Other Codes"), ("i94prtl", "LOS", "LOS ANGELES, CA"),
          ("i94prtl", "NYC", "NEW YORK, NY"), ("i94prtl", "CA", "NO STATE GIVEN"), ("i94cntyl", "582", "MEXICO")]


def _labels(spark):
    return spark.createDataFrame(LABELS, "format string, code string, label string")


def test_presence_ends_on_the_day_of_departure(spark):
    day = lambda month, d, year=2025: dt.date(year, month, d)
    stays = [(1, 582, day(1, 2), day(1, 4)), (1, 582, day(1, 2), day(1, 4)), (2, 582, day(1, 3), day(1, 3)), (3, 582, day(12, 30), None),
             (4, 582, day(12, 31), day(1, 5, 2026)), (5, 582, day(1, 9), day(1, 8)), (6, 528, day(12, 31, 2024), day(1, 2))]
    clean = spark.createDataFrame(stays, "cicid long, i94cit int, arrdate date, depdate date")
    rows = {(r.date, r.i94cit): (r.arrivals, r.departures, r.present) for r in travel_reports.tourists_present_by_day(clean).collect()}
    assert len(rows) == 365
    assert [rows[day(1, d), 582] for d in (1, 2, 3, 4, 9)] == [(0, 0, 0), (1, 0, 1), (1, 1, 1), (0, 1, 0), (0, 0, 0)]
    assert rows[day(12, 31), 582] == (1, 0, 2)
    assert travel_reports.tourists_present_by_day(clean.where("false")).count() == 0


def test_climate_counts_an_entry_once_for_each_citizenship(spark):
    june = dt.date(2025, 6, 1)
    entries = spark.createDataFrame([(1, june, 5), (1, june, 6), (2, june, None), (None, june, 5), (None, None, None)], "admission_id long, arrival_date date, city_temp_id long")
    travellers = spark.createDataFrame([(1, 582, "F"), (1, 582, "M"), (1, 528, None), (2, 528, None), (None, 582, None)], "admission_id long, citizen_of int, gender string")
    temperatures = spark.createDataFrame([(5, 10.0), (6, 20.0)], "city_temp_id long, avg_temperature double")
    rows = travel_reports.tourist_climate_by_country(entries, travellers, temperatures, _labels(spark)).collect()
    assert {tuple(r) for r in rows} == {(582, 6, "MEXICO", 2, 2, 15.0), (528, 6, None, 3, 2, 15.0), (None, 6, None, 1, 1, 10.0), (None, None, None, 1, 0, None)}


def test_destinations_outside_the_state_list_count_as_other(spark):
    usual = dict.fromkeys(ARRIVAL_COLUMNS) | {"i94cit": 582.0, "i94visa": 2.0}
    trips = [{"cicid": 1.0, "i94addr": "CA", "i94port": "LOS"}, {"cicid": 1.0, "i94addr": "CA", "i94port": "LOS"}, {"cicid": 2.0, "i94addr": "CA", "i94port": "NYC"},
             {"cicid": 3.0, "i94addr": "ca", "i94port": "LOS"}, {"cicid": 4.0, "i94addr": None, "i94port": None}, {"cicid": 5.0, "i94addr": "CA", "i94port": "CA"},
             {"cicid": 6.0, "i94addr": "CA", "i94port": "LOS", "i94visa": 1.0}]
    numbers = ("cicid", "i94cit", "i94visa")
    ddl = ", ".join(f"`{c}` {'double' if c in numbers else 'string'}" for c in ARRIVAL_COLUMNS)
    aligned = spark.createDataFrame([tuple((usual | t)[c] for c in ARRIVAL_COLUMNS) for t in trips], ddl)
    rows = travel_reports.tourist_destination_states(aligned, _labels(spark)).collect()
    assert {tuple(r) for r in rows} == {(582, "CA", "CALIFORNIA", 3, 1, 0.6), (582, "99", "All Other Codes", 2, 0, 0.4)}
