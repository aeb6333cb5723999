"""Warehouse tables, organized into one directory per layer."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.storage.files import Folder
from spendloom.storage.scratch import create_scratch_folder
from spendloom.storage.table import Table

LAYERS = ("raw", "bronze", "silver", "snapshots", "gold", "quarantine", "audit")


class Warehouse:
    """The tables under ``root``. Without a root, they are deleted when the application exits."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else create_scratch_folder(spark, "warehouse")
        )

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return the table named ``<layer>.<table>``. Its directories are created on first write."""
        layer, _, table = name.partition(".")
        if layer not in LAYERS or not table:
            raise ValueError(f"{name!r} is not layer.table with a layer among {LAYERS}")
        return Table(self.spark, f"{self.root}/{layer}/{table}", partition_by)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Replace an entire table with ``df`` and read it back."""
        return self.table(name).replace(df).read()

    def table_names(self) -> list[str]:
        """Return the names of all published tables."""
        tables_by_layer = {
            layer: Folder(self.spark, f"{self.root}/{layer}").names()
            for layer in LAYERS
        }
        names = [
            f"{layer}.{table}"
            for layer, tables in tables_by_layer.items()
            for table in tables
        ]
        return [name for name in names if self.table(name).exists()]

    def register_views(self) -> None:
        """Register each table's current version as a temporary view named ``<layer>_<table>``."""
        for name in self.table_names():
            self.read(name).createOrReplaceTempView(name.replace(".", "_"))

    def stream_checkpoint(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location, alongside the tables it writes."""
        return f"{self.root}/streams/{job_name}"
