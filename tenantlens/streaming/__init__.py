"""Structured Streaming jobs: deduplicated activity, daily capacity usage kept current as
bucket fetches arrive, and failure context kept current as refreshes and activity arrive.

Each stream reads landed files, and a ``foreachBatch`` step inserts only keys the stored
table lacks, so a micro-batch replayed after a crash adds nothing twice; the stream's
checkpoint records which files were consumed, so a restart resumes where it stopped.
"""
