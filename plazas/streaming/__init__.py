"""Incremental versions of the jobs: enrolment records, declaration lines
and log versions arrive as files, and the roster, the offer, the latest
versions and the funnel stay current with each micro-batch.

All jobs use Structured Streaming file sources with declared schemas and
a checkpoint folder, so a restart resumes exactly where it stopped. What is
current is kept in Spark's own streaming state, and each micro-batch replaces the
Parquet table that readers use. Each arriving row carries its stored position in
``_ord``, which settles ties whatever the order of arrival.
"""
