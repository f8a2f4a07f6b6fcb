"""Long-running Structured Streaming jobs.

Each job stores its checkpoint and tables in one folder and resumes from there without losing or double-counting
rows. None uses a watermark, because forecasts and reports can arrive weeks late and must still be included.
"""
