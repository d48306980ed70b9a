"""Exceptions raised when an operator cannot process its input data."""


class NotEnoughData(ValueError):
    """The data is insufficient for the requested fit, for example because one class is absent."""


class TooManyRowsError(ValueError):
    """A result that must stay small, such as a column's distinct categories, exceeded its size limit."""


class ConvergenceError(RuntimeError):
    """An iterative fit did not converge within the maximum number of iterations."""
