"""basketlens: customer analytics for retail invoice lines on Apache Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (readers),
``operators`` (the analyses), ``plans`` (whole jobs) and ``streaming``
(analyses kept current from a delivery feed).
"""

__version__ = "0.1.0"
