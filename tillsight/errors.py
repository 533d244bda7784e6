"""Exceptions for user-actionable job failures."""


class TillsightError(Exception):
    """Base class for all errors raised explicitly by this package."""


class MissingInputError(TillsightError):
    """Raised when an input table, required column or upstream stage output is missing."""


class InvalidModelError(TillsightError):
    """Raised when a saved model is invalid and cannot be applied."""
