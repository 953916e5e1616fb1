"""lutetia: property-market analytics as Spark DataFrame jobs.

The package cleans recorded sales and scraped listings into typed tables, audits
their quality, computes market statistics, scores districts and addresses by the
places around them, trains and applies price models with MLlib, maintains user
history tables and evaluates service telemetry, batch or streaming.

Every operator takes and returns DataFrames; nothing table-sized goes through the
Spark driver.
"""

__version__ = "0.1.0"
