"""Parse job stage logs into tables of events, stage durations and run outcomes."""
