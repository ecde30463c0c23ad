"""Exceptions that fail a job. Stages always propagate them, so downstream stages never run on stale or partial data."""


class QuotelakeError(Exception):
    """Base class of every error raised by this package."""


class ConfigurationError(QuotelakeError):
    """A required setting is missing."""


class EmptyInputError(QuotelakeError):
    """A stage had no input data and wrote no output."""


class MissingFieldError(QuotelakeError):
    """A required field is missing from every record, which indicates a source schema change."""


class ValidationError(QuotelakeError):
    """Stored data violates a constraint, such as unique keys or matching row counts."""


class StageFailedError(QuotelakeError):
    """A stage of the daily job has exhausted its retries."""
