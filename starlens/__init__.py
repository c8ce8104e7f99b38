"""starlens: star-schema sales analytics and category classification on Spark.

Every job takes DataFrames (or a folder of Parquet tables) and returns DataFrames.
Nothing here creates a SparkSession, prints, or collects table-sized data.
"""

from starlens.sources.tables import StarTables, load_star, read_table

__all__ = ["StarTables", "load_star", "read_table"]
