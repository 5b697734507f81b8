"""Streaming jobs that incrementally update warehouse tables as files arrive.

Jobs never drop late records and do not depend on arrival order or micro-batch boundaries. Each stores its
checkpoint in the warehouse and resumes from it on restart, without data loss or duplicates.
"""
