"""Custom exceptions raised by hearthlake jobs."""


class HearthlakeError(Exception):
    """Base class for all hearthlake exceptions."""


class SetupError(HearthlakeError):
    """The session or an output directory does not meet the job's preconditions."""


class SourceError(HearthlakeError):
    """An input is missing or unreadable."""


class DataError(HearthlakeError):
    """The data violates a validation rule that the job was asked to enforce."""
