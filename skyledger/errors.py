"""Exceptions raised when a job's input is missing or invalid."""


class MissingInputError(RuntimeError):
    """Raised when a job's required input is missing or empty."""


class DataQualityError(ValueError):
    """Raised when data quality checks block a load. ``failed`` lists the failed checks, most basic first."""

    def __init__(self, subject: str, failed: list[str]):
        super().__init__(f"{subject} failed: {', '.join(failed)}")
        self.failed = failed
