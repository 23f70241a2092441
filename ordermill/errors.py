"""Exceptions raised when a job fails because of its data."""


class JobError(Exception):
    """Base class for job failures caused by input data rather than a bug."""


class SourceError(JobError):
    """A source file is missing or does not match the expected format."""


class MissingLoadError(JobError):
    """A transform was requested for a date with no committed Bronze load."""


class CheckFailedError(JobError):
    """A Silver or Gold table failed a data quality assertion."""


class RevenueMismatchError(JobError):
    """Gold revenue does not match shop revenue."""
