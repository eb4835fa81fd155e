"""Exceptions that abort a job."""


class ConfigurationError(RuntimeError):
    """A required setting is missing or invalid."""


class LoadCheckError(RuntimeError):
    """Data is not fit to be loaded, or doesn't match what was declared or sent."""
