"""Access to a data directory's input tables and the derived tables that most queries build on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cityhum.functions.projection import MONTE_MARIO
from cityhum.operators import noise, shapes, traffic
from cityhum.operators.proximity import find_roads_within_radius
from cityhum.session import configure, new_scratch_path
from cityhum.sources.tables import (
    tune_partitions_for_scan,
    read_table,
    repartition_if_small,
    table_path,
)


class City:
    """Lazy views of the tables in one data directory."""

    # Coordinate reference system of the road and building tables, used to measure lengths and areas.
    EPSG = MONTE_MARIO

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return table_path(self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, name)

    def unparsed(self, name: str) -> DataFrame:
        """Read an input table that is expensive to parse, repartitioning it if its files give too little parallelism."""
        df = self.table(name)
        return repartition_if_small(df, self.path(name), unique_key=df.columns[0])

    def output(self, output_dir: str | None) -> str:
        """Return `output_dir` if given, otherwise a new path in the shared scratch directory."""
        return output_dir or new_scratch_path(self.spark, "output")

    def traffic(self) -> DataFrame:
        """Return the cleaned rows of `traffic_counts`."""
        return traffic.clean_traffic(
            tune_partitions_for_scan(
                self.table("traffic_counts"), self.path("traffic_counts")
            )
        )

    def totals(self) -> DataFrame:
        """Return one traffic total per road and interval."""
        return traffic.traffic_totals(self.traffic())

    def regular_totals(self) -> DataFrame:
        """Return the totals that have a known road and cover exactly one five-minute step."""
        return traffic.traffic_totals(traffic.filter_regular(self.traffic()))

    def roads(self) -> DataFrame:
        """Return all cleaned road rows."""
        return shapes.clean_roads(
            self.unparsed("roads").withColumn("epsg", lit(self.EPSG))
        )

    def lines(self) -> DataFrame:
        """Return the current roads with line geometry."""
        return shapes.road_lines(self.roads())

    def buildings(self) -> DataFrame:
        """Return all cleaned building rows."""
        return shapes.clean_buildings(
            self.unparsed("buildings").withColumn("epsg", lit(self.EPSG))
        )

    def building_updates(self) -> DataFrame:
        """Return updated and new building rows, each in its own coordinate reference system."""
        return shapes.clean_buildings(self.unparsed("building_updates"))

    def current_buildings(self) -> DataFrame:
        """Return the latest record for each building."""
        return shapes.get_latest_records(self.buildings(), "pk")

    def footprints(self) -> DataFrame:
        """Return the current buildings with polygon geometry."""
        return shapes.building_footprints(self.buildings())

    def passing_roads(self) -> DataFrame:
        """Return pairs of building footprints and nearby road lines."""
        return find_roads_within_radius(self.footprints(), self.lines())

    def noise(self) -> DataFrame:
        """Return the cleaned rows of `noise_readings`."""
        return noise.clean_noise(self.unparsed("noise_readings"))

    def readings(self) -> DataFrame:
        """Return the latest reading for each building and interval."""
        return noise.current_readings(self.noise())

    def usable_readings(self) -> DataFrame:
        """Return the current readings that are valid for averaging."""
        return noise.usable_readings(self.readings())
