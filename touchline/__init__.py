"""A football data warehouse on PySpark: load provider feeds, audit them and analyse them."""
