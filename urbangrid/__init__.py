"""Population-grid and census analytics on Spark.

Raster pixels become clean, georeferenced cells; cells gain features, a growth
projection and a random-forest urban score; newly urban cells are clustered into
growth centres and ranked by risk; a census sheet is parsed, rolled up and
projected. Every step is a DataFrame-to-DataFrame function so that Catalyst
plans the work and the same code runs on a laptop or a large cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
