"""sightline: exploratory analytics on Spark.

A library of DataFrame-to-DataFrame operators that profile tables, cross
columns, measure association and drift, compare datasets, prepare and enrich
data, search vectors by similarity and fit explanatory models.  Every operator
builds a Spark plan and returns a distributed DataFrame; nothing is collected
to the driver except bounded metadata (column lists, one-row parameters).
"""

from sightline.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
