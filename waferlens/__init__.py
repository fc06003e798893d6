"""waferlens: wafer-map analytics on Spark.

Selects per-site prober readings, assembles one sparse wafer map per run,
normalizes and interpolates the maps into fixed-size grayscale images, scores
each run and summarizes yield by day, as DataFrame and Structured Streaming
jobs.
"""
