"""Exceptions raised for invalid job input."""


class InputError(ValueError):
    """A job's input is invalid."""


class MissingInputError(InputError):
    """A required file or directory does not exist."""


class SchemaError(InputError):
    """A required input column is missing or misnamed."""


class EmptyInputError(InputError):
    """A stage has no input rows."""
