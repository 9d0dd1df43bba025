"""Exceptions for failures that an operator can act on, as opposed to bugs."""


class LoanLensError(Exception):
    """Base class for errors that the CLI reports without a stack trace."""


class SettingsError(LoanLensError):
    """A required setting is missing or invalid."""


class InputError(LoanLensError):
    """An input is missing or has an invalid schema or content."""


class MissingTableError(InputError, KeyError):
    """The requested table does not exist in the store."""

    __str__ = InputError.__str__


class TrainingPreconditionError(InputError):
    """No champion model exists, or the training data lacks one of the two classes."""


class ConstraintViolationError(LoanLensError):
    """Rows violate table constraints, so nothing was written."""


class ConcurrentWriteError(LoanLensError):
    """Another job modified the same table first; a retry picks up its changes."""
