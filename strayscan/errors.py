"""Exceptions that callers can handle."""


class NoPointsError(ValueError):
    """Raised when no valid points remain after cleaning to fit a model on."""

    def __init__(
        self, message: str = "no valid point is left after cleaning; nothing to cluster"
    ):
        super().__init__(message)


class MalformedInputError(ValueError):
    """Raised in strict mode when an input line is malformed rather than just incomplete."""


class ModelNotFoundError(LookupError):
    """Raised when a saved model is missing its bounds, its centers or both."""


class OutOfOrderError(ValueError):
    """Raised when a stream that requires arrival order receives out-of-order rows."""
