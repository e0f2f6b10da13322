"""A star schema small enough to check by hand.

Made-up rows: zip 20002 is listed twice (the first line wins), one
measurement has no geography type (kept) and one is borough-level (left
out), the earlier census has placeholder zeros, a zip's only station sits
at an address with a ZIP+4 postcode, Ozone is measured at a place that is
no neighborhood, and 2009 has no population.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from starmart.plans.geocoding import station_counts_nearest_address
from starmart.plans.warehouse import Warehouse
from starmart.sources.schemas import RAW_SCHEMAS

PUBLISHED = dt.datetime(2020, 1, 1)


def _table(spark, name, rows):
    schema = RAW_SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def _write_raw(spark) -> str:
    root = tempfile.mkdtemp(prefix="golden-", dir="/tmp")
    hoods = [dict(line_no=1, zip=20002, borough="North", neighborhood="Elm"),
             dict(line_no=2, zip=20001, borough="North", neighborhood="Elm"),
             dict(line_no=3, zip=20002, borough="South", neighborhood="Oak"),
             dict(line_no=4, zip=20003, borough="South", neighborhood="Oak")]
    m = [("PM2.5", "Neighborhood", "Elm", "06/01/2012", 7.0), ("NO2", "Neighborhood", "Elm", "1/5/2016", 10.0),
         ("NO2", None, "Elm", "07/01/2016", 5.0), ("NO2", "Borough", "Elm", "07/01/2016", 99.0),
         ("NO2", "Neighborhood", "Oak", "07/01/2016", 4.0), ("NO2", "Neighborhood", "Elm", "07/01/2009", 3.0),
         ("Ozone", "Neighborhood", "Nowhere", "07/01/2016", 1.0)]
    measurements = [dict(unique_id=i, name=n, geo_type_name=t, geo_place_name=p, start_date=d, data_value=v,
                         published_at=PUBLISHED) for i, (n, t, p, d, v) in enumerate(m)]
    measurements.append(dict(measurements[1]))  # a repeated delivery
    recent = [dict(tree_id=i, created_at=d, zipcode=z, status="Alive", health=h, borough="North")
              for i, d, z, h in [(1, "08/01/2015", 20001, "Good"), (2, "08/01/2015", 20001, None),
                                 (3, "03/01/2016", 20001, "Good"), (4, "03/01/2016", 20002, "Poor"),
                                 (5, "08/01/2015", 20003, "Good"), (1, "08/01/2015", 20001, "Good")]]
    old = [dict(objectid=i, cen_year=y, zipcode=z)
           for i, y, z in [(1, 2006, 20001), (2, 2006, 20001), (3, 2006, 20001), (4, 2005, 20002),
                           (5, 0, 20001), (6, 2006, 0)]]
    pops = [dict(line_no=1, zip_code=20001, **{f"y_{y}": 100 + y - 2010 for y in range(2010, 2019)}),
            dict(line_no=2, zip_code=20002, **{f"y_{y}": 200 + y - 2010 for y in range(2010, 2019)}),
            dict(line_no=3, zip_code=20003, **{f"y_{y}": 300 + y - 2010 for y in range(2010, 2019)}),
            dict(line_no=4, zip_code=20001, **{f"y_{y}": 9 for y in range(2010, 2019)})]
    addresses = [dict(address_id=1, lat=40.00, lon=-75.0, postcode="20001"),
                 dict(address_id=2, lat=40.01, lon=-75.0, postcode="20002"),
                 dict(address_id=3, lat=40.02, lon=-75.0, postcode="20003-0001")]
    stations = [dict(station_id=i, station_lat=la, station_lon=-75.0, station_name=f"S{i}", line="A")
                for i, la in [(1, 40.011), (2, 40.001), (3, 39.999), (4, 40.02), (5, 10.0)]]
    tables = {"zip_neighborhoods": hoods, "air_quality": measurements, "tree_census": recent,
              "tree_census_old": old, "zip_population": pops, "addresses": addresses, "stations": stations,
              "geocode_responses": []}
    for name, rows in tables.items():
        _table(spark, name, rows).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def test_golden_star(spark):
    root = _write_raw(spark)
    wh = Warehouse(spark, root)
    wh.station_counts = station_counts_nearest_address(wh)
    assert sorted(tuple(r) for r in wh.location_dim.collect()) == [
        (1000, 20002, "North", "Elm"), (1001, 20001, "North", "Elm"), (1002, 20003, "South", "Oak")]
    assert sorted(tuple(r) for r in wh.indicator_dim.collect()) == [(50, "NO2"), (51, "PM2.5"), (52, "Ozone")]
    assert sorted(tuple(r) for r in wh.station_counts.collect()) == [(20001, 2), (20002, 1)]
    assert sorted(tuple(r) for r in wh.fact.collect()) == [
        (1000, 2016, 50, 15.0, 1, 1, 206),
        (1001, 2012, 51, 7.0, 3, 2, 102),
        (1001, 2016, 50, 15.0, 2, 2, 106),
    ]
    counts = {(r.zip, r.year): r.tree_count for r in wh.tree_counts.collect()}
    assert [counts.get((20001, y)) for y in range(2005, 2019)] == [None] + [3] * 9 + [2] * 4
    assert counts[(20002, 2016)] == 1 and counts[(20002, 2005)] == 1 and (20002, 2015) not in counts
