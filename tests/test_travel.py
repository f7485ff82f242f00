"""Travel cleaning on rows and files built here."""

import datetime as dt
import json
import math
import os
import tempfile

from lakeshore.plans import travel


def test_arrival_cleaning_never_fails_on_bad_values(spark):
    from lakeshore.sources.schemas import ARRIVALS_RAW_SCHEMA

    # A made-up arrival record, then copies with odd and broken values.
    base = dict(cicid=1.0, i94yr=2016.0, i94mon=4.0, i94cit=101.0, i94res=101.0, i94port="NYC", arrdate=20566.0,
                i94mode=1.0, i94addr="NY", depdate=20570.0, i94bir=39.7, i94visa=2.0, count=1.0, dtadfile="20160422",
                visapost=None, occup=None, entdepa="G", entdepd="O", entdepu=None, matflag="M", biryear=1977.0,
                dtaddto="10292016", gender="F", insnum=None, airline="AA", admnum=55425779830.0, fltno="00464",
                visatype="B2")
    odd = dict(base, cicid=2.0, i94bir=float("nan"), depdate=None, dtadfile="Q4142016", dtaddto="D/S", admnum=0.0)
    bad = dict(base, cicid=3.0, dtadfile="2016042", dtaddto="02302016", i94mode=1e12)
    names = [f.split()[0] for f in ARRIVALS_RAW_SCHEMA.split(", ")]
    rows = [tuple(r[n] for n in names) for r in (base, base, odd, bad)]
    raw = spark.createDataFrame(rows, ARRIVALS_RAW_SCHEMA)
    out = {r.cicid: r for r in travel.clean_arrivals(raw).collect()}
    assert len(out) == 3
    assert out[1].arrdate == dt.date(2016, 4, 22) and out[1].i94bir == 39 and out[1].dtaddto == dt.date(2016, 10, 29)
    assert out[1].admnum == 55425779830 and "count" not in out[1].asDict() and "occup" not in out[1].asDict()
    assert out[2].i94bir is None and out[2].depdate is None and out[2].dtadfile == dt.date(2016, 10, 15)
    assert out[2].dtaddto is None and out[2].admnum == 0
    assert out[3].dtadfile is None and out[3].dtaddto is None and out[3].i94mode is None


def test_visa_classes_and_decoding(spark):
    arrivals = spark.createDataFrame([("B2", None, 1.0), ("B2", "STU", 2.0), ("GMT", None, 9.0), (None, None, 7.0)],
                                     "visatype string, occup string, i94mode double")
    out = {r.visatype: tuple(r)[1:] for r in travel.classify_visa_codes(arrivals, immigrant=["GMT"]).collect()}
    assert out == {"B2": ("nonimmigrant", 2, 1), "GMT": ("immigrant", 1, 0)}
    dim = travel.code_dimension(spark, {9: "Not reported ", 1: "Air"})
    assert [tuple(r) for r in dim.collect()] == [(1, "Air"), (9, "Not reported")]
    decoded = travel.decode(arrivals, "i94mode", dim, "mode").orderBy("i94mode").collect()
    assert [r.mode for r in decoded] == ["Air", None, None, "Not reported"]


def test_airports_demographics_temperatures(spark):
    airports = spark.createDataFrame([("K1", "120.0", "NA", "US", "US-CA", "X"), ("K2", "n/a", "NA", "US", "PR-U-A", "Y"),
                                      ("K3", "5", "EU", "FR", "FR-75", "Z")],
                                     "ident string, elevation_ft string, continent string, iso_country string, "
                                     "iso_region string, municipality string")
    out = [(r.ident, r.state, r.elevation) for r in travel.clean_airports(airports).collect()]
    assert out == [("K1", "CA", 120), ("K2", "PR", None)]
    # Invented for this test: places and round figures in the file's layout.
    path = tempfile.mkdtemp(prefix="demo-")
    with open(os.path.join(path, "demo.csv"), "w") as fh:
        fh.write("City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;"
                 "Foreign-born;Average Household Size;State Code;Race;Count\n")
        fh.write("Mudbrook;Maryland;30.5;100;200;300;10;20;2.5;MD;White;150\n")
        fh.write("Otterfield;Massachusetts;40.0;400;500;900;;70.0;2.0;MA;Asian;60\n")
    demo = {r.city: r for r in travel.clean_demographics(spark, path).collect()}
    assert demo["Mudbrook"].medianAge == 30.5 and demo["Mudbrook"].totalPopulation == 300
    assert demo["Otterfield"].numberOfVeterans is None and demo["Otterfield"].foreignBorn == 70
    temps = spark.createDataFrame([(dt.date(2000, 1, 1), 1.5, 0.1, "Corona", "United States", "33.87N", "117.57W"),
                                   (dt.date(2000, 1, 1), 2.5, 0.1, "Lyon", "France", "45.81N", "4.84E")],
                                  "dt date, AverageTemperature double, AverageTemperatureUncertainty double, "
                                  "City string, Country string, Latitude string, Longitude string")
    clean = travel.clean_temperatures(temps).collect()
    assert len(clean) == 1 and clean[0].Latitude == 33.87 and math.isclose(clean[0].Longitude, -117.57)
    assert "date" in clean[0].asDict()


def test_geocode_files_and_geography_lists(spark):
    root = tempfile.mkdtemp(prefix="geo-")
    with open(os.path.join(root, "Saint_Louis.json"), "w") as fh:
        json.dump({"results": [{"formatted_address": "St. Louis, MO, USA"}], "status": "OK"}, fh)
    cands = [tuple(r) for r in travel.geocode_candidates(spark, root).collect()]
    assert cands == [("Saint Louis", 0, "St. Louis, MO, USA")]
    geo = tempfile.mkdtemp(prefix="lists-")
    with open(os.path.join(geo, "United_States_states.json"), "w") as fh:
        json.dump([{"state_name": "Alaska"}, {"state_name": "Ohio"}], fh)
    with open(os.path.join(geo, "Virgin_Islands_(US)_states.json"), "w") as fh:
        json.dump([{"state_name": "Saint Croix"}], fh)
    for country, state, cities in [("United_States", "Alaska", ["Nome", "Kenai"]), ("Virgin_Islands", "Saint Croix", [])]:
        os.makedirs(os.path.join(geo, country), exist_ok=True)
        with open(os.path.join(geo, country, f"{state}_cities.json"), "w") as fh:
            json.dump([{"city_name": c} for c in cities], fh)
    got = sorted((tuple(r) for r in travel.geography_lists(spark, geo).collect()), key=str)
    assert got == sorted([("United States", "Alaska", "Kenai"), ("United States", "Alaska", "Nome"),
                          ("United States", "Ohio", None), ("Virgin Islands (US)", "Saint Croix", None)], key=str)


def test_appending_the_same_extract_twice_adds_nothing(spark, sf_small):
    from lakeshore.sources.tables import read_table

    cleaned = travel.clean_arrivals(read_table(spark, sf_small, "arrivals"))
    path = tempfile.mkdtemp(prefix="lake-") + "/arrivals"
    first = travel.append_to_lake(spark, cleaned, path, "arrivals_lake_test").count()
    second = travel.append_to_lake(spark, cleaned, path, "arrivals_lake_test").count()
    assert first == second == cleaned.count()
