"""Live timing jobs built on Structured Streaming.

Each job takes a stream of laps and a dedicated directory for its checkpoint and output tables. A job
restarted with the same directory resumes from that state.
"""
