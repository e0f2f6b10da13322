"""The raw tables, with those that are published as CSV files read from such files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import small_dense_key
from starmart.sources.csv import read_export_csv
from starmart.sources.schemas import POPULATION_YEARS, RAW_SCHEMAS
from starmart.sources.tables import RawTables

#: The columns of each export that the warehouse can't do without.
NEEDED = {
    "air_quality": ("unique_id", "name", "geo_type_name", "geo_place_name", "start_date", "data_value"),
    "tree_census": ("tree_id", "created_at", "zipcode"),
    "tree_census_old": ("objectid", "cen_year", "zipcode"),
    "zip_neighborhoods": ("zip", "borough", "neighborhood"),
    "zip_population": ("zip_code", *(f"y_{year}" for year in POPULATION_YEARS)),
}


class ExportTables(RawTables):
    """Raw tables of which five are CSV exports, ``{exports}/{name}.csv``.

    Each is a file or a folder of files.  Columns are found by their headers,
    and an empty text is a missing value.  Other tables are read from ``root``.
    """

    def __init__(self, spark: SparkSession, exports: str, root: str):
        super().__init__(spark, root)
        self.exports = exports.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        return self._export(name) if name in NEEDED else super().__getattr__(name)

    def _export(self, name: str) -> DataFrame:
        # Texts may hold line breaks, so a file is read by one task; large exports come in many files.
        rows = read_export_csv(self.spark, f"{self.exports}/{name}.csv", RAW_SCHEMAS[name], multi_line=True,
                               na_tokens=("",), required=NEEDED[name], keep_order=name.startswith("zip_"))
        if name == "air_quality":  # without a name or a place, a measurement belongs nowhere
            return rows.filter(F.col("name").isNotNull() & F.col("geo_place_name").isNotNull())
        if "line_no" in rows.columns:  # both zip tables list the zips of one city, so one task can number them
            return small_dense_key(rows.drop("line_no"), ["file_name", "file_line"], "line_no", 1).select(
                *RAW_SCHEMAS[name].names)
        return rows
