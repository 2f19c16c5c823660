"""Streaming job that tracks application status from incoming emails."""

from pyspark.sql import DataFrame

from mailsift.operators.applications import APPLICATION_KEY, application_status
from mailsift.streaming.job import StreamJob, create_upsert_job


def track_applications(
    emails: DataFrame, phrases: DataFrame, job_dir: str
) -> StreamJob:
    """Upsert the status per company and role. Older emails that arrive late are counted but do not change it."""
    return create_upsert_job(
        application_status(emails, phrases), job_dir, APPLICATION_KEY
    )
