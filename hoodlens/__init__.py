"""hoodlens: neighbourhood comparison jobs on Spark.

Business listings, packed customer check-ins and daily restaurant-inspection
snapshots are turned into per-location rating aggregates, check-in intervals,
business-to-health-grade pairs and neighbourhood profiles.  Every operator is a
function from DataFrames to a DataFrame; reading and publishing stay at the edges
(``hoodlens.sources`` and ``hoodlens.sinks``), and ``hoodlens.plans`` wires them
into the nightly and ad-hoc jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
