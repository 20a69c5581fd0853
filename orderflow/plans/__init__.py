"""Named jobs: each takes ``(spark, data_dir)``, reads the order-flow tables
from ``data_dir`` and returns one result DataFrame."""
