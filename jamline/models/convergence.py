"""The exception that solvers raise instead of returning an unconverged model."""


class NotConvergedError(RuntimeError):
    """Raised when a solver reaches its iteration limit before meeting its tolerance."""
