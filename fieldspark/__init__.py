"""fieldspark: Spark jobs for geotagged field observations.

The library turns tables of photo captures, growers, organizations, map
regions and raw field sessions into reporting tables, payouts, tokens, map
clusters and exports.  Every job is a function from DataFrames to
DataFrames, so Catalyst plans the whole pipeline and nothing is collected
to the driver.

Layout:

* ``sources``   -- declared schemas, table readers, file ingestion and sinks
* ``functions`` -- column expressions (geometry, names, money, dates, ids)
* ``operators`` -- reusable table operators (hierarchy, spatial join,
  clustering, segmentation, sketches, table changes)
* ``plans``     -- end-to-end jobs built from the operators
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
