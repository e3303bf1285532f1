"""Structured Streaming jobs that update the tables as grants, revisions and workbooks arrive.

Each job takes a stream and a workspace, and returns its running queries. Checkpoints are stored in the
workspace, so restarting a job with the same workspace resumes it. No job uses a watermark: late data is
never dropped, and results do not depend on batch boundaries, arrival order or restarts.
"""
