"""catalink: match and merge product catalogs with Spark.

The package loads and cleans master catalogs and dealer feeds, embeds product
descriptions, keeps the vectors in ordinary Parquet tables, finds the closest
master products for whole tables of queries (exactly or approximately), maps
dealers' codes to master codes, merges new products without duplicates and
resolves purchase orders and stock movements to master codes.

Every job is a function over DataFrames; the ``plans`` modules wire them to
named tables in a data folder, and ``streaming`` keeps tables current as files
arrive.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
