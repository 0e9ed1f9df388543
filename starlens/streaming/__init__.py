"""Structured Streaming jobs that keep sales results current as order lines arrive.

Every job reads the order-line table as a file stream, keeps its progress in a checkpoint
under the shared working folder and writes to stored tables in a way that makes a
replayed micro-batch harmless, so a job stopped at any point resumes from its checkpoint
with no line lost or counted twice.
"""
