"""Incremental jobs on Structured Streaming: live rep activity from the task feed and the lead
change merge. Each keeps its progress in a checkpoint folder and resumes there after a stop."""
