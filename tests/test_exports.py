"""Raw tables read from CSV exports: headers, missing columns and texts as they are."""

from __future__ import annotations

import os
import tempfile

import pytest

from starmart.plans.staging import staged_totals
from starmart.sources.exports import ExportTables


def exports(**files: str) -> str:
    folder = tempfile.mkdtemp(prefix="exports-", dir="/tmp")
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="") as out:
            out.write(text)
    return folder


def test_measurements_are_found_by_header_and_keep_their_texts(spark):
    folder = exports(air_quality="Data Value,Start_Date,Geo Place Name,Other,Geo Type Name,Name,unique_id\n"
                                 '1.5,1/1/2014," Hill, ""Old""\nTown ",x,,None,1\n'
                                 "2.5,1/1/2014,Höhe,x,Borough,None,2\n"
                                 "4,1/1/2014,,x,,None,3\n"
                                 "4,1/1/2014,Höhe,x,,,4\n")
    rows = staged_totals(ExportTables(spark, folder, "unused").air_quality).collect()
    assert [tuple(r) for r in rows] == [(2014, "None", ' Hill, "Old"\nTown ', 1.5)]


def test_file_order_stands_for_line_numbers(spark):
    lines = "".join(f"{zip_},Town,Hill {i}\n" for i, zip_ in enumerate([30, 10, 20, 10]))
    folder = exports(zip_neighborhoods="zip,borough,neighborhood\n" + lines)
    rows = ExportTables(spark, folder, "unused").zip_neighborhoods.orderBy("line_no").collect()
    assert [(r.line_no, r.zip, r.neighborhood) for r in rows] == [(1, 30, "Hill 0"), (2, 10, "Hill 1"), (3, 20, "Hill 2"), (4, 10, "Hill 3")]


def test_a_missing_column_is_named(spark):
    folder = exports(tree_census="tree_id,created_at\n1,01/01/2015\n")
    with pytest.raises(ValueError, match="zipcode"):
        ExportTables(spark, folder, "unused").tree_census
