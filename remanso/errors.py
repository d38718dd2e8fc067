"""Custom exceptions raised by the library."""


class CopyMismatchError(RuntimeError):
    """Raised when a copy's rows do not match its source."""


class IncompleteErasureError(RuntimeError):
    """Raised when files that an erasure is not allowed to modify may still contain an erased id."""
