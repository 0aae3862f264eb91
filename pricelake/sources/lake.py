"""The data lake tables used by the bronze, silver and gold jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from pricelake.schemas import BRONZE, GOLD, SILVER, TableSpec
from pricelake.sources.tables import DEFAULT_SLICES, Table


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and gold tables, plus the root directory for log and quarantine tables.

    A plain ``TableReader`` can be used for a read-only layer. New tables are created with
    ``slices`` slices per day; write cost is roughly proportional to the affected slices.
    """

    spark: SparkSession
    root: str
    bronze: Table
    silver: Table
    gold: Table
    slices: int = DEFAULT_SLICES

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        bronze: str = "bronze",
        silver: str = "silver",
        gold: str = "gold",
        slices: int = DEFAULT_SLICES,
    ) -> "Lake":
        """Return the lake at ``root``. Each layer is a subdirectory name or a full path."""
        if not root:
            raise ValueError("the location of the lake is missing")
        root = str(root).rstrip("/")

        def resolve_table(name: str, spec: TableSpec) -> Table:
            location = f"{root}/{name}" if name and "/" not in name else name
            return Table(spark, location, spec, slices)

        layers = (
            resolve_table(bronze, BRONZE),
            resolve_table(silver, SILVER),
            resolve_table(gold, GOLD),
        )
        return cls(spark, root, *layers, slices)

    def table(self, spec: TableSpec) -> Table:
        """Return the auxiliary table for ``spec`` under the lake root."""
        return Table(self.spark, f"{self.root}/{spec.name}", spec, self.slices)

    def create_layers(self) -> None:
        """Create the bronze, silver and gold tables if they do not exist."""
        for layer in (self.bronze, self.silver, self.gold):
            layer.create()
