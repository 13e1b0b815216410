"""Exceptions raised for expected job failures."""


class MixfactsError(Exception):
    """Base class for all errors raised by this library."""


class ConfigurationError(MixfactsError):
    """A setting is missing, unknown or out of range."""


class InputError(MixfactsError):
    """An input is unknown, was not delivered, or lacks a declared column."""


class CalibrationError(MixfactsError):
    """The calibration factor is zero or undefined and cannot be used to scale a feed."""


class ReconciliationError(MixfactsError):
    """Allocated spend does not match the budget total for a year that must reconcile."""


class ConvergenceError(MixfactsError):
    """An iterative method did not converge within the maximum number of iterations."""


class StorageError(MixfactsError):
    """A stored table has no complete version, or was modified by a concurrent writer."""
