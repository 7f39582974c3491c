"""salesmart: a Spark sales warehouse.

Shreds XML drops of sales reps and sales transactions into typed tables,
quarantines bad input with a reason, derives product, customer, calendar and
country dimensions with repeatable keys, stores sales and facts partitioned by
year, and answers revenue, unit and rep-performance reports over the star
schema.  Every job is a Spark plan: DataFrame in, DataFrame out, with I/O at
the edges.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
