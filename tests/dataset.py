"""Access to a folder of test tables and to its grants at each pipeline stage."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from almoner.operators.adequacy import compute_index_from_raw
from almoner.operators.cleaning import clean_grants, filter_grants
from almoner.operators.enrichment import map_country_iso3
from almoner.operators.tagging import GoalMaps, assign_goals
from almoner.sources.deliveries import unpack_deliveries
from almoner.sources.lookups import Lookups, read_lookup
from almoner.sources.scratch import create_scratch_folder


@dataclass(frozen=True)
class Dataset:
    """A folder of `<name>.parquet` tables. Reads are lazy, so a query scans only the columns it uses."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the named table without enforcing a schema."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def lookup(self, name: str) -> DataFrame:
        """Read the named lookup table."""
        return read_lookup(self.spark, self.folder, name)

    def lookups(self) -> Lookups:
        """Read all five lookup tables."""
        return Lookups.read(self.spark, self.folder)

    def goal_maps(self) -> GoalMaps:
        """Return the subsector and sector goal mappings in order of precedence."""
        return {
            level: self.lookup(f"{level}_goals") for level in ("subsector", "sector")
        }

    def raw(self) -> DataFrame:
        """Read the raw grants as ingested."""
        return self.table("grants_raw")

    def with_goals(self) -> DataFrame:
        """Return the raw grants with an added `sdg_goals` column."""
        return assign_goals(self.raw(), self.goal_maps())

    def cleaned(
        self, *, codes: bool = False, goals: bool = False, **filters: Collection | None
    ) -> DataFrame:
        """Clean the grants, apply `filter_grants`, and optionally add `country_iso3` and `sdg_goals`."""
        grants_df = filter_grants(clean_grants(self.raw()), **filters)
        if codes:
            grants_df = map_country_iso3(grants_df, self.lookup("country_codes"))
        return assign_goals(grants_df, self.goal_maps()) if goals else grants_df

    def index(self) -> DataFrame:
        """Compute the adequacy index."""
        return compute_index_from_raw(self.raw(), self.lookup("country_codes"))

    def workbook_folder(self) -> str:
        """Unpack the `grant_workbooks` deliveries as .xlsx files and return their scratch folder."""
        return self._unpacked("grant_workbooks", "xlsx")

    def csv_folder(self) -> str:
        """Unpack the `grant_csv_files` deliveries as .csv files and return their scratch folder."""
        return self._unpacked("grant_csv_files", "csv")

    def _unpacked(self, name: str, extension: str) -> str:
        folder = create_scratch_folder(self.spark, name)
        unpack_deliveries(self.table(name), folder, extension)
        return folder
