"""Exceptions for job failures caused by the input data rather than by the code."""


class DataError(ValueError):
    """The input data violates a constraint that the job relies on."""


class SchemaError(DataError):
    """A required column is missing or has the wrong data type."""


class InsufficientDataError(DataError):
    """There is not enough data to fit a model: a column has no values, or a class has no rows."""


class ConvergenceError(DataError):
    """Training did not converge within the iteration limit, so no model was produced."""
