"""Access to the warehouse tables that jobs maintain, and to their inputs."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.clock import to_epoch_day
from stormledger.functions.outages import objectid_partition
from stormledger.schemas import ORIGIN, ORIGIN_TYPE
from stormledger.sources.files import FileSystem
from stormledger.sources.inputs import (
    Inputs,
    empty_input,
    has_input,
    resolve_input_path,
    read_input,
)
from stormledger.sources.scratch import create_scratch_folder
from stormledger.sources.table import Table

OUTAGES = "outage_data"
WEATHER = "weather_data"


@dataclass(frozen=True)
class Warehouse:
    """A job's read-only ``inputs`` and the output tables it writes under ``root``."""

    spark: SparkSession
    root: str
    inputs: Inputs

    @classmethod
    def scratch(cls, spark: SparkSession, inputs: Inputs) -> "Warehouse":
        """Create a temporary warehouse for a one-off run. It is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "warehouse"), inputs)

    def input(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_input(self.spark, self.inputs, name)

    def path(self, name: str) -> str:
        """Return the path of a table, model or checkpoint in this warehouse."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(
        self,
        name: str,
        partition: Column | None = None,
        initial: Callable[[], DataFrame] | None = None,
    ) -> Table:
        """Open a table at its current version."""
        return Table(self.spark, self.path(name), partition, initial)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Create or fully overwrite a table, and return the written rows."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def publish_dates(
        self, name: str, df: DataFrame, date_column: str, dates: Collection[date] = ()
    ) -> DataFrame:
        """Overwrite the given ``dates`` (by default, the whole table) with rows from ``df``, and return the full table."""
        table = self.table(name, to_epoch_day(date_column), initial=lambda: df.limit(0))
        if dates:
            epoch_days = {(day - date(1970, 1, 1)).days for day in dates}
            is_target_date = F.col(date_column).cast("date").isin(*dates)
            table.replace(
                df.filter(is_target_date).unionByName(
                    table.read(epoch_days).filter(~is_target_date)
                ),
                epoch_days,
            )
        else:
            table.replace(df)
        return table.read()

    def outages(self, create: bool = False) -> Table:
        """Open the outage table, seeded from the ``outage_data`` input.

        Reading the seed fails if that input is missing. Only load jobs may pass ``create`` to start empty instead.
        """
        null_origin = F.lit(None).cast(ORIGIN_TYPE).alias(ORIGIN)
        return self.table(
            OUTAGES,
            objectid_partition(),
            lambda: self._seed(OUTAGES, create).select("*", null_origin),
        )

    def weather(self, create: bool = False) -> Table:
        """Open the table of weather at each outage, seeded from the ``weather_data`` input as in ``outages``."""
        return self.table(WEATHER, initial=lambda: self._seed(WEATHER, create))

    def joined(self) -> Table:
        """Open the unplanned outages joined to weather, partitioned by start date. Its ``note`` records the source versions."""
        return self.table("int_outage_weather_joined", to_epoch_day("start_time"))

    def source_versions(self) -> dict[str, int | str]:
        """Return the outage and weather table versions, using the input's fingerprint for a table not yet written."""
        return {
            name: self.table(name).version or self._input_stamp(name)
            for name in (OUTAGES, WEATHER)
        }

    def _input_stamp(self, name: str) -> str:
        input_path = resolve_input_path(self.inputs, name)
        return FileSystem(self.spark, input_path).stamp(input_path)

    def _seed(self, name: str, create: bool) -> DataFrame:
        if has_input(self.spark, self.inputs, name):
            return self.input(name)
        if not create:
            raise FileNotFoundError(
                f"{name} is neither in the warehouse nor among the inputs"
            )
        return empty_input(self.spark, name)
