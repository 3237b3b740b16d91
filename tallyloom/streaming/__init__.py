"""The loads and reports as Structured Streaming jobs.

None of them has a watermark: a row counts however late it comes, and neither the order of arrival,
the batch boundaries nor a restart changes the result.
"""
