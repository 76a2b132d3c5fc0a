"""pulseboard: team-activity analytics on Spark.

Decodes JSON activity feeds (commits, chat messages, challenge submissions)
into typed tables, sets bad records aside with a reason, and computes
per-team counts, contributor leaderboards, sentiment breakdowns and
sliding-window activity. The same DataFrame functions serve batch jobs over
the stored tables and Structured Streaming jobs over the feed.
"""

__version__ = "0.1.0"
