"""quipu: batch analytics on Spark for raw public-sector exports.

The library turns four kinds of dirty exports (volcano seismic catalogues,
police road-accident reports, a school staffing census and billed electricity
use) into clean tables, grouped statistics, rankings, month-on-month trends
and fitted models.  Everything is expressed as Spark DataFrame operations so
that the same code runs on a laptop and on a large cluster.

Layout:

* ``quipu.sources``   - readers and writers (Parquet, CSV, JSON arrays, JDBC, text reports)
* ``quipu.functions`` - column expressions used by the cleaning steps
* ``quipu.operators`` - reusable DataFrame operators (profiling, quantiles, joins, time series, models)
* ``quipu.plans``     - the jobs of each domain, one function per query
* ``quipu.streaming`` - incremental versions of the loading and totals jobs
"""

__version__ = "0.1.0"
