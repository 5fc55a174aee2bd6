"""User-facing errors, which the CLI reports without a traceback."""


class JobError(Exception):
    """Raised when a job cannot produce its result from the given input."""


class ModelError(JobError):
    """Raised when a stored model is missing or incomplete."""
