"""Exceptions for errors that the caller can resolve."""


class StarsiftError(Exception):
    """Base class for errors explicitly raised by this library."""


class InputError(StarsiftError):
    """A required input or setting is missing or incomplete."""


class TrainingError(StarsiftError):
    """A model cannot be trained on the given reviews."""


class ConcurrentWriteError(StarsiftError):
    """Another job modified the table first. No changes were committed, so the job is safe to retry."""
