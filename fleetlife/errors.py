"""Exceptions for errors the caller can fix. Messages state what is wrong and where."""


class UsageError(ValueError):
    """A job cannot run as requested. Raised directly for out-of-range parameters."""


class InputError(UsageError):
    """An input is missing or does not have the structure the job requires."""


class ModelError(UsageError):
    """A model is missing, malformed, too large, or incompatible with the available features."""
