"""Exception types that callers may want to handle separately."""


class EmptyInputError(ValueError):
    """Raised when there are no rows to validate or train on."""


class BadTimestampError(ValueError):
    """Raised in strict mode when rows have missing or unparseable timestamps."""


class ModelNotFoundError(FileNotFoundError):
    """Raised when no fully saved model exists at the given path."""


class NotStreamableError(ValueError):
    """Raised when a streaming source is a table that jobs rewrite rather than an append-only one."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job modifies a table while this job is writing to it."""
