"""Exceptions raised by the daily run."""


class DataReadinessError(Exception):
    """The inputs of a run are not fit to be processed (missing, stale, drifted or empty)."""


class SchemaDriftError(DataReadinessError):
    """A delivered table lacks required columns."""

    def __init__(self, table: str, missing: list[str]):
        self.table = table
        self.missing = sorted(missing)
        super().__init__(f"{table} was delivered without {', '.join(self.missing)}")
