"""Named jobs over the catalogue: each takes a SparkSession and a table folder."""
