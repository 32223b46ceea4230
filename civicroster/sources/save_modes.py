"""Save modes, with the same semantics for Parquet and database tables."""

SAVE_MODES = ("append", "overwrite", "ignore", "error")


class TableExistsError(Exception):
    """Raised when the save mode is ``error`` and the table already exists."""


def should_write(mode: str, table_name: str, exists: bool) -> bool:
    """Return whether to write. Raise on an unknown mode, or in ``error`` mode if the table exists."""
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    if exists and mode == "error":
        raise TableExistsError(f"table {table_name} already exists")
    return not (exists and mode == "ignore")
