"""Sources and sinks: the feed (batch or stream), the stored tables, topics."""
