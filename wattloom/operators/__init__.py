"""DataFrame operators over keyed time series.

Each series is identified by the `keys` columns, which are never null. The timestamp column is `ts`,
missing measures are null, and `keys=()` treats the whole DataFrame as one series.
"""
