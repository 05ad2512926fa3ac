"""Exceptions raised by Stocktide jobs."""


class StocktideError(Exception):
    """Base class for Stocktide exceptions."""


class EmptySalesFactError(StocktideError):
    """The sales fact has no sales to base a recommendation on."""


class MissingOutputError(StocktideError):
    """An upstream stage's output directory contains no data files."""


class ConstraintViolationError(StocktideError):
    """A batch violates a key or not-null constraint of its target table."""

    def __init__(self, table: str, rules: list[str]):
        super().__init__(f"{table}: {'; '.join(rules)}")
        self.table = table
        self.rules = rules


class ConcurrentRunError(StocktideError):
    """Another run is active or committed its load first."""


class SalesFactOwnershipError(StocktideError):
    """A different job type owns the sales fact, so this job cannot determine which sales are already counted."""
