"""cirrus: Spark jobs for daily weather observations.

The package turns landed weather-service responses and flat JSON records into an
append-only observation log, keeps the latest version of every station-day, classifies
wind direction and season, and builds monthly, seasonal and rolling statistics, gap and
coverage reports and data-quality checks. Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
